"""Connected components by alternating large-star and small-star rounds.

This is the edge-rewriting algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014): O(log n) rounds in theory
and a few in practice.  Every round is a handful of joins and
min-aggregations, and no vertex's neighbour list is ever collected - so a hub
touching a third of all edges is combined map-side.

* large-star: every vertex ``u`` links each larger neighbour to
  ``m(u)`` = the smallest of ``u`` and its neighbours;
* small-star: every vertex ``u`` links itself and each smaller neighbour
  to the smallest of them.

The rounds end when the links form stars: every vertex has at most one
smaller neighbour, and that neighbour has none.  Each round's links are
checkpointed, so the plan stays small and a lost executor costs one round.
Ids may be of any type that can be ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.steps import cut


def _links(df: DataFrame, *ends: str) -> DataFrame:
    """Distinct links ``(a, b)`` with ``a > b`` between the columns ``ends``, taken in pairs."""
    pairs = [f"greatest({x}, {y}), least({x}, {y})" for x, y in zip(ends[::2], ends[1::2], strict=True)]
    return df.selectExpr(f"stack({len(pairs)}, {', '.join(pairs)}) as (a, b)").filter("a != b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.selectExpr("stack(2, a, b, b, a) as (u, v)")
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    # the larger end of every link moves from the smaller end u to u's minimum
    return _links(links.join(m, links["b"] == m["u"]), "a", "m")


def _small_star(links: DataFrame) -> DataFrame:
    m = links.groupBy("a").agg(F.min("b").alias("m"))
    return _links(links.join(m, "a"), "a", "m", "b", "m")


def _is_settled(links: DataFrame) -> bool:
    ends = links.selectExpr("stack(2, a, 1, 0, b, 0, 1) as (v, up, down)")
    per_vertex = ends.groupBy("v").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return per_vertex.filter("up > 1 or (up = 1 and down = 1)").isEmpty()


def linked_components(pairs: DataFrame) -> DataFrame:
    """``(node_id, component)`` of every vertex with a link to another one.

    ``pairs`` are undirected links ``(src, dst)``; repeats, self-links and
    links with a null end are ignored.  ``component`` is the smallest id
    reachable by links.
    """
    links = cut(_links(pairs.filter("src is not null and dst is not null"), "src", "dst"))
    while not _is_settled(links):
        links = cut(_small_star(_large_star(links)))
    # in a star forest the centre is the smaller end of each of its links
    return links.selectExpr("stack(2, a, b, b, b) as (node_id, component)").distinct()


def component_labels(vertices: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(node_id, component)`` with the smallest id of each weakly connected component.

    ``vertices`` (``node_id``) may list isolated vertices, which label themselves.
    """
    return (
        vertices.select("node_id")
        .distinct()
        .join(linked_components(pairs), "node_id", "left")
        .select("node_id", F.coalesce("component", "node_id").alias("component"))
    )


def component_sizes(labels: DataFrame) -> DataFrame:
    """``(component, size)`` from a label table."""
    return labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
