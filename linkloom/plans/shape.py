"""Degrees, weights, messages of one round and other shape views of one graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators import graph as g
from linkloom.operators.dense import dense_rank_ids
from linkloom.plans import inputs
from linkloom.plans.parsing import PARSED_EDGES_SQL

# Reference SQL (DuckDB dialect) for the shape views of the default graphs.
OUT_DEGREES_SQL = f"""
WITH e AS ({PARSED_EDGES_SQL})
SELECT src AS node_id, count(*) AS out_degree FROM e WHERE dataset = 'web_a' GROUP BY src
"""

DEGREE_SEQUENCE_SQL = f"""
WITH d AS ({OUT_DEGREES_SQL})
SELECT out_degree, count(*) AS vertices FROM d GROUP BY out_degree
"""

EDGE_WEIGHTS_SQL = f"""
WITH e AS ({PARSED_EDGES_SQL}), w AS (SELECT * FROM e WHERE dataset = 'web_a')
SELECT line_id, src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS weight FROM w
"""

INBOUND_WEIGHT_SUM_SQL = f"""
WITH w AS ({EDGE_WEIGHTS_SQL})
SELECT dst AS node_id, sum(weight) AS in_weight FROM w GROUP BY dst
"""

MIN_IN_NEIGHBOR_SQL = f"""
WITH e AS ({PARSED_EDGES_SQL})
SELECT dst AS node_id, min(src) AS min_src FROM e WHERE dataset = 'social' GROUP BY dst
"""

CANONICAL_EDGES_SQL = f"""
WITH e AS ({PARSED_EDGES_SQL})
SELECT line_id, least(src, dst) AS lo, greatest(src, dst) AS hi, 1 AS attr
FROM e WHERE dataset = 'social'
"""

RECIPROCAL_LINKS_SQL = f"""
WITH e AS ({PARSED_EDGES_SQL}), s AS (SELECT DISTINCT src, dst FROM e WHERE dataset = 'social' AND src <> dst)
SELECT x.src AS a, x.dst AS b FROM s x JOIN s y ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst
"""


def out_degrees(spark: SparkSession, base: str, dataset: str = "web_a") -> DataFrame:
    """Out-degree of every source vertex (repeats counted)."""
    return g.out_degrees(inputs.edges(spark, base, dataset))


def vertex_out_degrees(spark: SparkSession, base: str, dataset: str = "web_a") -> DataFrame:
    """Every vertex of the graph (pages and endpoints) with its out-degree, zeros included."""
    v = inputs.vertices(spark, base, dataset)
    return g.vertex_out_degrees(v, inputs.edges(spark, base, dataset))


def degree_sequence(spark: SparkSession, base: str, dataset: str = "web_a") -> DataFrame:
    """How many source vertices have each out-degree."""
    return g.degree_histogram(inputs.edges(spark, base, dataset))


def edge_weights(spark: SparkSession, base: str, dataset: str = "web_a") -> DataFrame:
    """Every parsed edge with weight 1 / out-degree of its source."""
    return g.edge_weights(inputs.edges(spark, base, dataset)).select("line_id", "src", "dst", "weight")


def inbound_weight_sum(spark: SparkSession, base: str, dataset: str = "web_a") -> DataFrame:
    """Sum of incoming edge weights per vertex (one summed-message round)."""
    return g.inbound_weight_sum(inputs.edges(spark, base, dataset))


def min_in_neighbor(spark: SparkSession, base: str, dataset: str = "social") -> DataFrame:
    """Smallest source id linking to each vertex (one min-message round)."""
    return g.min_in_neighbor(inputs.edges(spark, base, dataset))


def canonical_edges(spark: SparkSession, base: str, dataset: str = "social") -> DataFrame:
    """Every edge oriented from its smaller to its larger id."""
    e = inputs.edges(spark, base, dataset).withColumn("attr", F.lit(1))
    return g.canonical_edges(e).select("line_id", "lo", "hi", "attr")


def reciprocal_links(spark: SparkSession, base: str, dataset: str = "social") -> DataFrame:
    """Pairs of vertices linking to each other."""
    return g.reciprocal_pairs(inputs.edges(spark, base, dataset))


def dense_vertex_ids(spark: SparkSession, base: str, dataset: str = "web_a") -> DataFrame:
    """Vertices numbered 0..n-1 in ascending id order."""
    v = inputs.vertices(spark, base, dataset).select("node_id")
    return dense_rank_ids(v, "node_id")


def dangling_pages(spark: SparkSession, base: str, dataset: str = "web_a") -> DataFrame:
    """Vertices without outgoing edges, with their in-link count and whether they are listed."""
    v = inputs.vertices(spark, base, dataset).select("node_id", "listed")
    return g.sinks(v, inputs.edges(spark, base, dataset)).select("node_id", "in_links", "listed")
