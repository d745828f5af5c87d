"""Dense, stable numbering of a sorted key set (a distributed ``zipWithIndex``).

Keys are range-partitioned and sorted inside each partition; the position
inside a partition comes from ``monotonically_increasing_id`` (partition
index in the high bits, row index in the low 33 bits).  Per-partition row
counts - one row per partition, so bounded by the partition count - are
turned into offsets and broadcast.  No step puts all keys in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.steps import cut

_LOW_BITS = (1 << 33) - 1


def dense_rank_ids(keys: DataFrame, key: str, out: str = "dense_id") -> DataFrame:
    """Number the distinct values of ``key`` 0..n-1 in ascending order.

    The same input always gives the same numbering, whatever the partition
    count.  The numbered keys are checkpointed once, so the count pass and
    the join pass see the very same partitioning.
    """
    spark = keys.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        keys.select(key)
        .distinct()
        .repartitionByRange(parts, key)
        .sortWithinPartitions(key)
        .withColumn("_mid", F.monotonically_increasing_id())
        .select(
            key,
            F.shiftright("_mid", 33).alias("_pid"),
            F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)).alias("_pos"),
        )
    )
    ranged = cut(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"),
    ).fillna(0, ["_off"])
    return ranged.join(F.broadcast(offsets), "_pid").select(
        key, (F.col("_off") + F.col("_pos")).alias(out)
    )
