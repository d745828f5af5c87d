"""Typed inputs derived from the raw tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.graph import endpoints
from linkloom.operators.link_state import fold_events, resolve
from linkloom.sources.edge_list import graph_edges, parse_edges
from linkloom.sources.feed import clean_events
from linkloom.sources.labels import latest_labels
from linkloom.sources.tables import datasets, read_table

WEB = ("web_a", "web_b")


def lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "edge_lines")


def edges(spark: SparkSession, base: str, dataset: str) -> DataFrame:
    """Parsed edges ``(line_id, src, dst)`` of one graph."""
    return graph_edges(lines(spark, base), dataset)


def all_edges(spark: SparkSession, base: str) -> DataFrame:
    """Parsed edges ``(line_id, dataset, src, dst, attr)`` of every graph."""
    return parse_edges(lines(spark, base))


def web_nodes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "web_nodes")


def clean_feed(spark: SparkSession, base: str) -> DataFrame:
    return clean_events(read_table(spark, base, "link_events"), datasets(spark, base))


def labels(spark: SparkSession, base: str) -> DataFrame:
    return latest_labels(read_table(spark, base, "seed_labels"))


def vertices(spark: SparkSession, base: str, dataset: str | None = None) -> DataFrame:
    """Vertex set per graph: listed pages and parsed edge endpoints.

    ``(dataset, node_id, listed, in_edges)``; restricted to one graph when
    ``dataset`` is given.
    """
    e = all_edges(spark, base)
    n = web_nodes(spark, base)
    if dataset is not None:
        e = e.filter(F.col("dataset") == dataset)
        n = n.filter(F.col("dataset") == dataset)
    ends = e.select("dataset", F.explode(F.array("src", "dst")).alias("node_id")).select(
        "dataset", "node_id", F.lit(False).alias("listed"), F.lit(True).alias("in_edges")
    )
    listed = n.select("dataset", "node_id", F.lit(True).alias("listed"), F.lit(False).alias("in_edges"))
    return (
        ends.unionByName(listed)
        .groupBy("dataset", "node_id")
        .agg(F.bool_or("listed").alias("listed"), F.bool_or("in_edges").alias("in_edges"))
    )


def age_flags(spark: SparkSession, base: str, dataset: str | None = None) -> DataFrame:
    """``(dataset, node_id, is_new, first_seen)`` for the vertices of the web graphs.

    A vertex is old iff its page row was first seen strictly before the
    graph's snapshot; endpoints without a page row are new.
    """
    v = vertices(spark, base, dataset).filter(F.col("dataset").isin(*WEB))
    n = web_nodes(spark, base).select("dataset", "node_id", "first_seen")
    snap = datasets(spark, base).select("dataset", "snapshot_at")
    j = v.join(n, ["dataset", "node_id"], "left").join(snap, "dataset", "left")
    old = F.coalesce(F.col("first_seen") < F.col("snapshot_at"), F.lit(False))
    return j.select("dataset", "node_id", (~old).alias("is_new"), "first_seen")


def link_state(spark: SparkSession, base: str, dataset: str | None = None) -> DataFrame:
    """Links of the web graphs after the change feed (see :mod:`linkloom.operators.link_state`)."""
    e = all_edges(spark, base).filter(F.col("dataset").isin(*WEB))
    feed = clean_feed(spark, base)
    if dataset is not None:
        e = e.filter(F.col("dataset") == dataset)
        feed = feed.filter(F.col("dataset") == dataset)
    return resolve(e.select("dataset", "src", "dst"), fold_events(feed))


def grown_pairs(spark: SparkSession, base: str, dataset: str) -> DataFrame:
    """Present links ``(src, dst)`` of one web graph after the change feed."""
    return link_state(spark, base, dataset).select("src", "dst")


def snapshot_pairs(spark: SparkSession, base: str, dataset: str) -> DataFrame:
    """Distinct links ``(src, dst)`` of one graph's edge list."""
    return edges(spark, base, dataset).select("src", "dst").distinct()


def endpoint_ids(e: DataFrame) -> DataFrame:
    return endpoints(e)
