"""Triangle listing on an undirected simple graph.

Each pair ``(lo, hi)`` is oriented from the endpoint of lower rank to the
one of higher rank, rank = (degree, id).  A triangle is then found exactly
once as a path ``u -> v -> w`` closed by ``u -> w``.  Orienting by degree
bounds every vertex's out-list by ``sqrt(2m)``: a hub, being of high rank,
keeps its huge list on the incoming side, so the path join does at most
O(m^1.5) work in total and the hub's partition is the one adaptive
execution splits.  Triangles are counted, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.steps import cut


def oriented(pairs: DataFrame) -> DataFrame:
    """``(u, v)`` per pair ``(lo, hi)``, from lower to higher (degree, id)."""
    deg = (
        pairs.select(F.explode(F.array("lo", "hi")).alias("node_id"))
        .groupBy("node_id")
        .agg(F.count(F.lit(1)).alias("deg"))
    )
    d1 = deg.select(F.col("node_id").alias("lo"), F.col("deg").alias("dlo"))
    d2 = deg.select(F.col("node_id").alias("hi"), F.col("deg").alias("dhi"))
    p = pairs.join(d1, "lo").join(d2, "hi")
    lo_first = (F.col("dlo") < F.col("dhi")) | ((F.col("dlo") == F.col("dhi")) & (F.col("lo") < F.col("hi")))
    return p.select(
        F.when(lo_first, F.col("lo")).otherwise(F.col("hi")).alias("u"),
        F.when(lo_first, F.col("hi")).otherwise(F.col("lo")).alias("v"),
    )


def triangles(pairs: DataFrame) -> DataFrame:
    """Every triangle once, as ``(a, b, c)`` vertex ids, of pairs ``(lo, hi)``."""
    o = cut(oriented(pairs))
    first = o.select(F.col("u").alias("a"), F.col("v").alias("b"))
    second = o.select(F.col("u").alias("b"), F.col("v").alias("c"))
    close = o.select(F.col("u").alias("a"), F.col("v").alias("c"))
    return first.join(second, "b").join(close, ["a", "c"], "left_semi").select("a", "b", "c")


def vertex_triangles(pairs: DataFrame) -> DataFrame:
    """``(node_id, triangles)`` for every endpoint of ``pairs``, zeros included."""
    t = triangles(pairs)
    per = t.select(F.explode(F.array("a", "b", "c")).alias("node_id")).groupBy("node_id").agg(
        F.count(F.lit(1)).alias("triangles")
    )
    verts = pairs.select(F.explode(F.array("lo", "hi")).alias("node_id")).distinct()
    return verts.join(per, "node_id", "left").select(
        "node_id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )
