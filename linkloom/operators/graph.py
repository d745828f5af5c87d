"""Basic graph shape operators: vertices, degrees, weights, views and subgraphs.

An edge table has at least ``src`` and ``dst`` (64-bit ids); a vertex table
has ``node_id``.  All operators are joins and aggregations that Catalyst
plans; degree-style aggregations combine partially before the shuffle, so a
hub vertex holding a large share of the edges is summed map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def endpoints(edges: DataFrame) -> DataFrame:
    """Distinct endpoint ids ``(node_id)`` of an edge table."""
    return edges.select(F.explode(F.array("src", "dst")).alias("node_id")).distinct()


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(node_id, out_degree)`` for every id with an outgoing edge; repeats counted."""
    return edges.groupBy(F.col("src").alias("node_id")).agg(F.count(F.lit(1)).alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """``(node_id, in_degree)`` for every id with an incoming edge; repeats counted."""
    return edges.groupBy(F.col("dst").alias("node_id")).agg(F.count(F.lit(1)).alias("in_degree"))


def vertex_out_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Every vertex with its out-degree, 0 when it has no outgoing edge."""
    d = out_degrees(edges)
    return vertices.select("node_id").join(d, "node_id", "left").select(
        "node_id", F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree")
    )


def degree_histogram(edges: DataFrame) -> DataFrame:
    """How many source vertices have each out-degree."""
    return out_degrees(edges).groupBy("out_degree").agg(F.count(F.lit(1)).alias("vertices"))


def edge_weights(edges: DataFrame) -> DataFrame:
    """Each edge with ``weight = 1 / out_degree(src)``.

    The degree is aggregated and joined back rather than computed with a
    window: a window would sort a hub's whole edge list in one task, while
    the join lets adaptive execution split a skewed source partition.
    """
    d = out_degrees(edges).withColumnRenamed("node_id", "src")
    return edges.join(d, "src").withColumn("weight", 1.0 / F.col("out_degree")).drop("out_degree")


def weighted_pairs(edges: DataFrame) -> DataFrame:
    """Distinct pairs ``(src, dst, weight)`` with ``weight = multiplicity / out_degree``.

    Collapsing repeated links first shrinks the edge table that iterative
    rank jobs scan in every step without changing any sum.  The links move
    once, to where all links of their source are.
    """
    m = edges.select("src", "dst").repartition("src").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
    d = m.groupBy("src").agg(F.sum("mult").alias("out_degree"))
    return m.join(d.hint("shuffle_hash"), "src").select(
        "src", "dst", (F.col("mult") / F.col("out_degree")).alias("weight")
    )


def inbound_weight_sum(edges: DataFrame) -> DataFrame:
    """Per destination, the sum of the ``1/out_degree`` weights of its in-edges."""
    return (
        weighted_pairs(edges)
        .groupBy(F.col("dst").alias("node_id"))
        .agg(F.sum("weight").alias("in_weight"))
    )


def min_in_neighbor(edges: DataFrame) -> DataFrame:
    """Per destination, the smallest source id linking to it (self-loops included)."""
    return edges.groupBy(F.col("dst").alias("node_id")).agg(F.min("src").alias("min_src"))


def distinct_links(edges: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per directed pair with its multiplicity and first ``line_id``."""
    return edges.groupBy(*keys, "src", "dst").agg(
        F.count(F.lit(1)).alias("multiplicity"), F.min("line_id").alias("first_line_id")
    )


def canonical_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from its smaller to its larger id (no de-duplication)."""
    return edges.select(
        "*", F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi")
    ).drop("src", "dst")


def simple_undirected(edges: DataFrame) -> DataFrame:
    """Distinct undirected pairs ``(lo, hi)`` with ``lo < hi``; self-loops dropped."""
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi"))
        .distinct()
    )


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs ``a < b`` linked in both directions.

    Each distinct directed pair is keyed by its unordered pair and flagged by
    direction; a pair is reciprocal when both flags are seen.  One shuffle,
    no self-join.
    """
    p = edges.filter(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"),
        F.greatest("src", "dst").alias("b"),
        (F.col("src") < F.col("dst")).alias("forward"),
    )
    return (
        p.groupBy("a", "b")
        .agg(F.max(F.col("forward").cast("int")).alias("f"), F.min(F.col("forward").cast("int")).alias("r"))
        .filter((F.col("f") == 1) & (F.col("r") == 0))
        .select("a", "b")
    )


def triplets(edges: DataFrame, vertices: DataFrame, attrs: list[str]) -> DataFrame:
    """Edges joined with the attributes of both endpoints.

    ``vertices`` has ``node_id`` and ``attrs``; the result carries
    ``src_<attr>`` and ``dst_<attr>``, NULL where an endpoint has no row.
    """
    v = vertices.select("node_id", *attrs)
    s = v.select(F.col("node_id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    d = v.select(F.col("node_id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return edges.join(s, "src", "left").join(d, "dst", "left")


def induced_subgraph(edges: DataFrame, kept: DataFrame) -> DataFrame:
    """Edges whose two endpoints are both in ``kept`` (a ``node_id`` table)."""
    k = kept.select("node_id").distinct()
    return edges.join(k.withColumnRenamed("node_id", "src"), "src", "left_semi").join(
        k.withColumnRenamed("node_id", "dst"), "dst", "left_semi"
    )


def sinks(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices without outgoing edges, with their number of in-edges."""
    srcs = edges.select(F.col("src").alias("node_id")).distinct()
    ins = in_degrees(edges)
    return vertices.join(srcs, "node_id", "left_anti").join(ins, "node_id", "left").withColumn(
        "in_links", F.coalesce("in_degree", F.lit(0)).cast("bigint")
    ).drop("in_degree")
