"""Validation of the link change feed.

Rows sharing an ``event_id`` are copies delivered again; they count once.
An event is valid when its cleaned op (trimmed, lower-cased) is ``add``,
``remove`` or ``reweight``, ``dst`` is known, ``event_time`` is not before
the graph's snapshot, a reweight carries a positive weight and an add
carries a positive weight or none (then 1.0).  The first failing rule is the
reason an event is quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.text import clean_op

OPS = ("add", "remove", "reweight")


def classify_events(events: DataFrame, datasets: DataFrame) -> DataFrame:
    """Add ``op_clean`` and ``reason`` (NULL for valid events) to raw feed rows.

    Works row by row (plus a broadcast join to the small graph catalogue), so
    it is the same on a batch table and on a stream.
    """
    snap = F.broadcast(datasets.select("dataset", "snapshot_at"))
    e = events.join(snap, "dataset", "left")
    op = clean_op("op")
    w = F.col("weight")
    reason = (
        F.when(~op.isin(*OPS), F.lit("unknown_op"))
        .when(F.col("dst").isNull(), F.lit("null_dst"))
        .when(F.col("event_time") < F.col("snapshot_at"), F.lit("before_snapshot"))
        .when((op == "reweight") & (w.isNull() | (w <= 0)), F.lit("bad_weight"))
        .when((op == "add") & w.isNotNull() & (w <= 0), F.lit("bad_weight"))
    )
    return e.withColumn("op_clean", op).withColumn("reason", reason).drop("snapshot_at")


def _clean_columns(c: DataFrame) -> DataFrame:
    weight = (
        F.when(F.col("op_clean") == "remove", F.lit(None).cast("double"))
        .when((F.col("op_clean") == "add") & F.col("weight").isNull(), F.lit(1.0))
        .otherwise(F.col("weight"))
    )
    return c.select(
        "event_id",
        "event_time",
        "arrived_at",
        "dataset",
        "src",
        "dst",
        F.col("op_clean").alias("op"),
        weight.alias("weight"),
    )


def clean_events(events: DataFrame, datasets: DataFrame) -> DataFrame:
    """One row per valid event id, op cleaned and weight normalised."""
    c = classify_events(events.dropDuplicates(["event_id"]), datasets)
    return _clean_columns(c.filter(F.col("reason").isNull()))


def clean_rows(classified: DataFrame) -> DataFrame:
    """Valid rows of an already classified feed (copies not removed)."""
    return _clean_columns(classified.filter(F.col("reason").isNull()))


def bad_events(events: DataFrame, datasets: DataFrame) -> DataFrame:
    """One row per rejected event id: the raw row and the first failing reason."""
    c = classify_events(events.dropDuplicates(["event_id"]), datasets)
    return c.filter(F.col("reason").isNotNull()).select(
        "event_id", "event_time", "dataset", "src", "dst", "op", "weight", "reason"
    )
