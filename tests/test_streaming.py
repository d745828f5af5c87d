"""Streaming jobs on small built feeds: final tables equal the batch results."""

import os
import tempfile

from pyspark.sql import functions as F
from linkloom.streaming import edge_files
from linkloom.sources.edge_list import parse_edges
from test_algorithms import EVENTS


def _feed(spark):
    rows = [(i, t, t + (100 if i == 4 else 1), "g", s, d, op, w) for i, t, s, d, op, w in EVENTS]
    rows.append((8, 9, 10, "g", 1, None, "add", 1.0))  # made up: a row with no destination
    rows.append((9, 9, 10, "g", 1, 5, " UPSERT", 1.0))  # made up: an unknown op
    df = spark.createDataFrame(
        rows, "event_id bigint, t long, a long, dataset string, src bigint, dst bigint, op string, weight double"
    )
    return df.select(
        "event_id", F.timestamp_seconds("t").alias("event_time"), F.timestamp_seconds("a").alias("arrived_at"),
        "dataset", "src", "dst", "op", "weight",
    )


def _datasets(spark):
    return spark.createDataFrame([("g", "web", 0)], "dataset string, kind string, s long").select(
        "dataset", "kind", F.timestamp_seconds("s").alias("snapshot_at")
    )


def _land(df, folder, chunks):
    df.repartitionByRange(chunks, "arrived_at").write.parquet(folder)


def _run(spark, start):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    feed = _feed(spark)
    _land(feed, os.path.join(root, "landing"), 3)
    src = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(root, "landing"))
    start(src, os.path.join(root, "out"), os.path.join(root, "ck")).awaitTermination()
    return os.path.join(root, "out")


def test_edge_ingest_once_per_line(spark):
    root = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    rows = [(1, "a", "f1", 1, "1 2"), (2, "a", "f1", 2, "# c"), (3, "a", "f2", 1, "x 3"), (4, "a", "f2", 2, "3 4")]
    df = spark.createDataFrame(rows, "line_id bigint, dataset string, file string, line_no int, line string")
    land = os.path.join(root, "landing")
    df.filter("file = 'f1'").coalesce(1).write.parquet(os.path.join(land, "a"))
    src = spark.readStream.schema(df.schema).parquet(land + "/*")
    edge_files.start_edge_ingest(src, os.path.join(root, "out"), os.path.join(root, "ck")).awaitTermination()
    # f1 delivered a second time together with f2
    df.coalesce(1).write.parquet(os.path.join(land, "b"))
    src = spark.readStream.schema(df.schema).parquet(land + "/*")
    edge_files.start_edge_ingest(src, os.path.join(root, "out"), os.path.join(root, "ck")).awaitTermination()
    got = sorted(map(tuple, edge_files.read_ingested_edges(spark, os.path.join(root, "out")).collect()))
    assert got == sorted(map(tuple, parse_edges(df).collect()))
    bad = [r["line_id"] for r in edge_files.read_rejected_lines(spark, os.path.join(root, "out")).collect()]
    assert bad == [3]
