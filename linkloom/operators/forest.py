"""Minimum spanning forest by Boruvka's rounds.

In each round every tree takes the lightest link that leaves it, and trees
joined by such links become one.  Links are in one strict order (weight, then
ids), so no round closes a circle.  The number of trees at least halves each
time, and links within a tree are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.components import linked_components
from linkloom.operators.steps import cut


def spanning_forest(links: DataFrame) -> DataFrame:
    """The rows ``(lo, hi, weight)`` of the lightest set of links that joins all that ``links`` (``src``, ``dst``, ``weight``) join.

    Direction is ignored; of several links between two vertices the lightest
    counts.
    """
    pairs = links.filter("src != dst").groupBy(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi"))
    left = cut(pairs.agg(F.min("weight").alias("weight")).withColumns({"a": F.col("lo"), "b": F.col("hi")}))
    forest = left.select("lo", "hi", "weight").limit(0)
    while not left.isEmpty():
        link = F.struct("weight", "lo", "hi", "a", "b")
        ends = left.select(F.explode(F.array("a", "b")).alias("tree"), link.alias("link"))
        taken = cut(ends.groupBy("tree").agg(F.min("link").alias("link")).select("link.*").distinct())
        forest = forest.union(taken.select("lo", "hi", "weight"))
        trees = cut(linked_components(taken.select(F.col("a").alias("src"), F.col("b").alias("dst"))))
        for end in ("a", "b"):
            joined = trees.select(F.col("node_id").alias(end), F.col("component").alias(f"{end}_tree"))
            left = left.join(joined, end).drop(end).withColumnRenamed(f"{end}_tree", end)
        left = cut(left.filter("a != b"))
    return forest
