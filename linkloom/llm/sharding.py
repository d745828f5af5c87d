"""Shuffle a corpus into shards of equal length: a two-pass external shuffle.

Pass one scatters the rows by a seeded hash into buckets that fit in memory.
Pass two shuffles each bucket (Spark's ``shuffle`` is Fisher-Yates) and numbers
the rows: a bucket starts where the buckets before it end, and the global
position gives the shard and the slot in turn.  Shard lengths therefore
differ by one row at most, and every shard is a uniform sample of the corpus.

Nulls and empty texts are rows like any other, and so are repeated rows.  An
empty table gives an empty result.  Input columns called ``shard`` or
``slot`` are replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.sources.tables import read_table

SHARDS = 8
BUCKET_BYTES = 8 << 20
LEAST_BUCKETS = 64
#: Start positions of at most this many buckets are sent to every task; more are joined by a shuffle.
BROADCAST_BUCKETS = 1_000_000


def sharded(rows: DataFrame, shards: int = SHARDS, size: Column | None = None, seed: int = 17) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (place in the shard, from 0 without gaps).

    ``size`` is the memory a row takes in bytes; by default the length of its
    ``text``.  Columns of map type take no part in the scattering.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) if size is None else size
    total = rows.select(F.sum(size + 64).alias("bytes")).first()["bytes"] or 0
    count = max(LEAST_BUCKETS, math.ceil(total / BUCKET_BYTES))
    hashed = [F.col(f"`{c}`") for c, kind in rows.dtypes if "map<" not in kind]
    key = F.xxhash64(F.lit(seed), *hashed)
    scattered = rows.select(key.alias("key"), F.pmod(key, F.lit(count)).cast("int").alias("bucket"), F.struct("*").alias("row"))
    starts = (
        scattered.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("start"))
    )
    if count <= BROADCAST_BUCKETS:
        starts = F.broadcast(starts)
    shuffled = (
        scattered.repartition(count, "bucket")
        .sortWithinPartitions("bucket", "key")
        .groupBy("bucket")
        .agg(F.collect_list("row").alias("rows"))
        .select("bucket", F.posexplode(F.shuffle("rows", F.lit(seed))).alias("at", "row"))
    )
    kept = [F.col(f"row.`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")]
    position = F.col("start") + F.col("at")
    return shuffled.join(starts, "bucket").select(
        *kept, (position % shards).cast("int").alias("shard"), F.floor(position / shards).alias("slot")
    )


def write_shards(shards: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``<path>/shard=<k>/`` with each file's rows in slot order."""
    (
        shards.withColumn("_file", F.floor(F.col("slot") / rows_per_file))
        .repartition("shard", "_file")
        .sortWithinPartitions("shard", "slot")
        .drop("_file")
        .write.partitionBy("shard")
        .parquet(path)
    )


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard and slot of every document of the corpus, in 8 shards of equal length.

    ``size`` and ``text_crc32`` describe the text as it arrived in its shard.
    """
    text = F.coalesce("text", F.lit(""))
    return sharded(read_table(spark, base, "documents")).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "utf-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
