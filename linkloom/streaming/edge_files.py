"""Edge-list files parsed as they land.

The stream delivers the lines of whole files (``line_id, dataset, file,
line_no, line``).  Each micro-batch classifies its lines with the batch
parser, appends valid edges and quarantines rejected lines under its own
``batch_id`` partition (so a re-run batch overwrites itself), and records
the files it finished.  Lines of a file already recorded by an earlier batch
are dropped, so a file delivered twice is ingested once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkloom.sources.edge_list import classify_lines
from linkloom.streaming import tables


def _paths(out: str) -> dict[str, str]:
    o = out.rstrip("/")
    return {k: f"{o}/{k}" for k in ("edges", "rejected", "files", "_ready")}


def start_edge_ingest(
    lines: DataFrame, out: str, checkpoint: str, *, trigger: dict | None = None
) -> StreamingQuery:
    """Start parsing the streaming edge-list ``lines`` into tables under ``out``."""
    spark = lines.sparkSession
    p = _paths(out)
    files_schema = spark.createDataFrame([], "file string, batch_id int").schema
    if not tables.exists(spark, p["_ready"]):
        tables.create_empty(spark, p["files"], files_schema, ["batch_id"])
        tables.mark(spark, p["_ready"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        bs = batch.sparkSession
        done = tables.read(bs, p["files"], files_schema).filter(F.col("batch_id") < batch_id)
        b = (
            batch.select("line_id", "dataset", "file", "line_no", "line")
            .dropDuplicates(["line_id"])
            .join(done.select("file"), "file", "left_anti")
        )
        c = classify_lines(b).withColumn("batch_id", F.lit(batch_id)).persist()
        edges = c.filter(F.col("status") == "valid").select(
            "line_id", "dataset", "src", "dst", F.lit(1).alias("attr"), "batch_id"
        )
        bad = c.filter(F.col("status") == "rejected").select(
            "line_id", "dataset", "file", "line_no", "line", "reason", "batch_id"
        )
        tables.overwrite_partitions(edges, p["edges"], ["batch_id"])
        tables.overwrite_partitions(bad, p["rejected"], ["batch_id"])
        tables.overwrite_partitions(c.select("file", "batch_id").distinct(), p["files"], ["batch_id"])
        c.unpersist()

    w = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def read_ingested_edges(spark: SparkSession, out: str) -> DataFrame:
    """Valid edges ``(line_id, dataset, src, dst, attr)`` ingested so far."""
    return spark.read.parquet(_paths(out)["edges"]).select(
        "line_id", "dataset", "src", "dst", F.col("attr").cast("int")
    )


def read_rejected_lines(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined lines with the first reason they failed."""
    return spark.read.parquet(_paths(out)["rejected"]).drop("batch_id")
