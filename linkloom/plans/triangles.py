"""Triangle jobs on the undirected simple version of a graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.steps import cut

from linkloom.operators.graph import simple_undirected
from linkloom.operators.triangles import triangles, vertex_triangles
from linkloom.plans import inputs
from linkloom.plans.parsing import PARSED_EDGES_SQL

# Reference SQL (DuckDB dialect): triangles of the undirected simple social graph.
_UNDIRECTED_SQL = f"""
SELECT DISTINCT least(src, dst) AS lo, greatest(src, dst) AS hi
FROM ({PARSED_EDGES_SQL}) WHERE dataset = 'social' AND src <> dst
"""

TRIANGLES_SQL = f"""
WITH p AS ({_UNDIRECTED_SQL})
SELECT a.lo AS x, a.hi AS y, b.hi AS z
FROM p a JOIN p b ON a.lo = b.lo AND a.hi < b.hi JOIN p c ON c.lo = a.hi AND c.hi = b.hi
"""

TRIANGLE_COUNT_SQL = f"""
WITH p AS ({_UNDIRECTED_SQL}), t AS ({TRIANGLES_SQL}),
v AS (SELECT lo AS node_id FROM p UNION SELECT hi FROM p),
m AS (SELECT x AS node_id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t)
SELECT v.node_id, count(m.node_id) AS triangles FROM v LEFT JOIN m USING (node_id) GROUP BY v.node_id
"""

TRIANGLE_TOTAL_SQL = f"""
WITH p AS ({_UNDIRECTED_SQL}), t AS ({TRIANGLES_SQL})
SELECT (SELECT count(*) FROM (SELECT lo FROM p UNION SELECT hi FROM p)) AS vertices,
       (SELECT count(*) FROM p) AS pairs,
       (SELECT count(*) FROM t) AS triangles,
       3 * (SELECT count(*) FROM t) AS vertex_triangle_sum
"""


def _pairs(spark: SparkSession, base: str, dataset: str) -> DataFrame:
    return cut(simple_undirected(inputs.edges(spark, base, dataset)))


def triangle_count(spark: SparkSession, base: str, dataset: str = "social") -> DataFrame:
    """Triangles through each vertex."""
    return vertex_triangles(_pairs(spark, base, dataset))


def triangle_total(spark: SparkSession, base: str, dataset: str = "social") -> DataFrame:
    """Vertex, pair and triangle counts of the graph."""
    p = _pairs(spark, base, dataset)
    null = F.lit(None).cast("bigint")
    n_pairs = p.agg(null.alias("vertices"), F.count(F.lit(1)).alias("pairs"), null.alias("triangles"))
    n_vert = p.select(F.explode(F.array("lo", "hi")).alias("v")).agg(
        F.count_distinct("v").alias("vertices"), null.alias("pairs"), null.alias("triangles")
    )
    n_tri = triangles(p).agg(null.alias("vertices"), null.alias("pairs"), F.count(F.lit(1)).alias("triangles"))
    # three one-row aggregates folded into one row
    t = n_pairs.unionByName(n_vert).unionByName(n_tri).agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in ("vertices", "pairs", "triangles")]
    )
    return t.withColumn("vertex_triangle_sum", F.col("triangles") * 3)


def _range_of(node: str, width: int) -> Column:
    """``floor(node / width)`` in whole numbers, for ids of any size and sign."""
    return F.expr(f"{node} div {width} - if({node} % {width} < 0, 1, 0)")


def triangle_buckets(spark: SparkSession, base: str, dataset: str = "social", width: int = 10000) -> DataFrame:
    """Triangles inside each id range ``[b * width, (b + 1) * width)``."""
    p = _pairs(spark, base, dataset)
    inside = p.withColumn("bucket", _range_of("lo", width)).filter(F.col("bucket") == _range_of("hi", width))
    t = triangles(inside.select("lo", "hi")).select(_range_of("a", width).alias("bucket"))
    per = t.groupBy("bucket").agg(F.count(F.lit(1)).alias("triangles"))
    buckets = inside.select("bucket").distinct()
    return buckets.join(per, "bucket", "left").select(
        "bucket",
        (F.coalesce("triangles", F.lit(0)) * 3).cast("bigint").alias("vertex_triangle_sum"),
        F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"),
    )


def local_clustering(spark: SparkSession, base: str, dataset: str = "social") -> DataFrame:
    """Share of each vertex's neighbour pairs that are linked."""
    p = _pairs(spark, base, dataset)
    deg = p.select(F.explode(F.array("lo", "hi")).alias("node_id")).groupBy("node_id").agg(
        F.count(F.lit(1)).alias("degree")
    )
    t = vertex_triangles(p)
    j = deg.join(t, "node_id")
    coef = F.when(
        F.col("degree") >= 2, F.col("triangles") / (F.col("degree") * (F.col("degree") - 1) / 2.0)
    )
    return j.select("node_id", "degree", "triangles", coef.alias("coefficient"))
