"""Updating component labels and hop distances after the graph changed.

Components after added links: each new link is re-keyed to the old labels
of its ends (a new vertex is its own label), components are computed on
that small label graph, and the winning label is mapped back.  Since each
old label is the smallest id of its old component, the result equals a full
recomputation.

Distances after added and removed links (unit lengths):

1. *keep* - level by level of the old distances, a vertex at old distance k
   keeps it as an upper bound if a link that still exists reaches it from a
   kept vertex at level k-1 (so a path of that length still exists);
2. *relax* - starting from the kept vertices, distances are lowered along
   the new links, frontier by frontier, until nothing improves.

Every value is the length of a real path and no link can shorten any
distance any more, so the result equals a breadth-first search on the new
graph.  The work of step 2 is limited to the vertices whose distance changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.components import component_labels
from linkloom.operators.steps import cut


def merge_components(old: DataFrame, added: DataFrame) -> DataFrame:
    """``(node_id, component)`` after adding links ``added`` = ``(src, dst)`` to ``old`` labels."""
    lab = old.select("node_id", "component")
    s = lab.select(F.col("node_id").alias("src"), F.col("component").alias("ls"))
    d = lab.select(F.col("node_id").alias("dst"), F.col("component").alias("ld"))
    le = (
        added.join(s, "src", "left")
        .join(d, "dst", "left")
        .select(F.coalesce("ls", "src").alias("src"), F.coalesce("ld", "dst").alias("dst"))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    le = cut(le)
    lv = le.select(F.explode(F.array("src", "dst")).alias("node_id")).distinct()
    root = component_labels(lv, le).select(F.col("node_id").alias("label"), F.col("component").alias("root"))
    new_ids = added.select(F.explode(F.array("src", "dst")).alias("node_id")).distinct().join(
        lab, "node_id", "left_anti"
    ).select("node_id", F.col("node_id").alias("component"))
    allv = lab.unionByName(new_ids)
    return allv.join(root.withColumnRenamed("label", "component"), "component", "left").select(
        "node_id", F.coalesce("root", "component").alias("component")
    )


def repair_distances(old: DataFrame, pairs: DataFrame, source: int) -> DataFrame:
    """Hop distances ``(node_id, dist)`` on ``pairs`` from ``source``, repaired from ``old``."""
    links = cut(pairs.select("src", "dst").distinct())
    old = cut(old.select("node_id", F.col("dist").cast("int").alias("dist")))
    level = pairs.sparkSession.range(1).select(F.lit(source).cast("bigint").alias("node_id"), F.lit(0).alias("dist"))
    kept = level
    for k in range(1, (old.agg(F.max("dist")).first()[0] or 0) + 1):
        at_k = old.filter(F.col("dist") == k).select("node_id")
        reached = links.join(level.select(F.col("node_id").alias("src")), "src").select(F.col("dst").alias("node_id"))
        level = cut(reached.distinct().join(at_k, "node_id", "left_semi").select("node_id", F.lit(k).alias("dist")))
        if level.isEmpty():
            break
        kept = kept.unionByName(level)
    distances = frontier = cut(kept)
    while not frontier.isEmpty():
        found = (
            links.join(frontier.select(F.col("node_id").alias("src"), "dist"), "src")
            .groupBy(F.col("dst").alias("node_id"))
            .agg((F.min("dist") + 1).alias("dist"))
        )
        known = distances.select("node_id", F.col("dist").alias("known"))
        frontier = cut(
            found.join(known, "node_id", "left").filter("known is null or dist < known").select("node_id", "dist")
        )
        distances = cut(distances.join(frontier.select("node_id"), "node_id", "left_anti").unionByName(frontier))
    return distances
