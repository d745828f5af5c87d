"""Strongly connected components and the bow tie of a directed graph.

Components are found by colouring.  Every vertex starts with its own colour
and takes the smallest one that reaches it along the edges.  The vertices of a
colour that can reach the vertex it started from are one component.  What is
left is coloured again, without the edges between different colours.

Colours are in random order, which keeps the number of rounds small for long
chains.  The vertex with the most links both ways has the smallest one, so the
large core of a web graph is found in the first round.  Vertices without an
edge in or without an edge out are components of their own and need no colour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.components import linked_components
from linkloom.operators.graph import endpoints
from linkloom.operators.steps import cut
from linkloom.operators.vertex_program import VertexProgram, run_vertex_program

_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def _colour(node: Column, first: int) -> Column:
    """A different number for every node in scrambled order; ``first`` has the smallest."""
    x = node.bitwiseXOR(F.lit(first))
    x = x.bitwiseXOR(F.shiftleft(x, 13))
    x = x.bitwiseXOR(F.shiftrightunsigned(x, 7))
    return x.bitwiseXOR(F.shiftleft(x, 17)).bitwiseXOR(F.lit(_LOWEST))


def reached(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices`` (``node_id``, ``hit``) with ``hit`` set wherever a vertex that had it leads to."""
    program = VertexProgram(
        ["hit"],
        lambda vertex, message: {"hit": vertex["hit"] | message},
        lambda src, dst, edge: F.when(src["hit"] & ~dst["hit"], F.lit(True)),
        "max",
    )
    return run_vertex_program(vertices, edges, program, False, None, "out").state


def _reversed(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def strong_components(edges: DataFrame) -> DataFrame:
    """``(node_id, component)`` for every endpoint: the smallest id among the vertices that it reaches and that reach it."""
    colouring = VertexProgram(
        ["colour"],
        lambda vertex, message: {"colour": F.least(vertex["colour"], message)},
        lambda src, dst, edge: F.when(src["colour"] < dst["colour"], src["colour"]),
        "min",
    )
    left = cut(edges.select("src", "dst").filter("src != dst").distinct())
    found = None
    while True:
        leaving = left.groupBy(F.col("src").alias("node_id")).agg(F.count(F.lit(1)).alias("out"))
        entering = left.groupBy(F.col("dst").alias("node_id")).agg(F.count(F.lit(1)).alias("in"))
        inner = cut(leaving.join(entering, "node_id").select("node_id", F.least("out", "in").alias("links")))
        hub = inner.agg(F.max(F.struct("links", "node_id")).alias("hub")).first()["hub"]
        if hub is None:
            break
        start = inner.select("node_id", _colour(F.col("node_id"), hub["node_id"]).alias("colour"))
        ends = [inner.select(F.col("node_id").alias(end)) for end in ("src", "dst")]
        left = cut(left.join(ends[0], "src", "left_semi").join(ends[1], "dst", "left_semi"))
        coloured = cut(run_vertex_program(start, left, colouring, _HIGHEST, None, "out").state)
        of = [coloured.select(F.col("node_id").alias(end), F.col("colour").alias(f"{end}_colour")) for end in ("src", "dst")]
        left = cut(left.join(of[0], "src").join(of[1], "dst").filter("src_colour = dst_colour").select("src", "dst"))
        roots = coloured.select("node_id", (F.col("colour") == _colour(F.col("node_id"), hub["node_id"])).alias("hit"))
        back = reached(roots, _reversed(left)).filter("hit").select("node_id")
        members = coloured.join(back, "node_id")
        smallest = members.groupBy("colour").agg(F.min("node_id").alias("component"))
        new = cut(members.join(smallest, "colour").select("node_id", "component"))
        found = new if found is None else cut(found.union(new))
        for end in ("src", "dst"):
            left = left.join(new.select(F.col("node_id").alias(end)), end, "left_anti")
        left = cut(left)
    vertices = endpoints(edges)
    if found is None:
        return vertices.withColumn("component", F.col("node_id"))
    return vertices.join(found, "node_id", "left").select("node_id", F.coalesce("component", "node_id").alias("component"))


def bow_tie(edges: DataFrame) -> DataFrame:
    """``(node_id, component, region)`` for every endpoint of ``edges``.

    The core is the strong component with the most vertices (of equal ones
    that with the smallest id).  The other regions are ``in`` (leads to the
    core), ``out`` (reached from it), ``tendril`` (joined to it when direction
    is ignored) and ``disconnected``.
    """
    edges = cut(edges.select("src", "dst").distinct())
    labelled = cut(strong_components(edges))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    core = sizes.orderBy(F.desc("size"), "component").limit(1).select("component", F.lit(True).alias("core"))
    marked = cut(labelled.join(F.broadcast(core), "component", "left").withColumn("core", F.coalesce("core", F.lit(False))))
    seeds = marked.select("node_id", F.col("core").alias("hit"))
    into = reached(seeds, _reversed(edges)).filter("hit").select("node_id", F.lit("in").alias("into"))
    outof = reached(seeds, edges).filter("hit").select("node_id", F.lit("out").alias("outof"))
    joined = cut(linked_components(edges)).withColumnRenamed("component", "part")
    around = joined.join(marked.filter("core").select("node_id"), "node_id").select("part").distinct()
    tendril = joined.join(around, "part").select("node_id", F.lit("tendril").alias("tendril"))
    for region in (into, outof, tendril):
        marked = marked.join(region, "node_id", "left")
    region = F.when(F.col("core"), "core").otherwise(F.coalesce("into", "outof", "tendril", F.lit("disconnected")))
    return marked.select("node_id", "component", region.alias("region"))
