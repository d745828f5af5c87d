"""Distances from one source or from a set of seeds: in hops, or by link weight.

The hop search is level-synchronous: the frontier (vertices first reached at
the previous level) is joined with the edges on ``src``, candidate
destinations are reduced to one row each (the smallest seed), and the ones
not reached before become the next frontier.  Each level is written once
under the run folder (``level=<k>``), so the visited set is the union of
the written levels, no level is rewritten, and a stopped search resumes
after its last written level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.steps import cut
from linkloom.operators.vertex_program import VertexProgram, run_vertex_program


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _committed_levels(spark: SparkSession, folder: str) -> int:
    """Number of consecutive committed levels 0, 1, ... under ``folder``."""
    fs, _ = _fs(spark, folder)
    k = 0
    while True:
        _, marker = _fs(spark, f"{folder}/level={k}/_SUCCESS")
        if not fs.exists(marker):
            return k
        k += 1


def bfs_levels(
    edges: DataFrame,
    seeds: DataFrame,
    folder: str,
    max_levels: int | None = None,
) -> DataFrame:
    """Hop distance and nearest seed of every vertex reachable from ``seeds``.

    ``seeds`` has ``node_id``; the result is ``(node_id, dist int, seed)``
    where ``seed`` is the smallest seed id at distance ``dist``.
    ``folder`` must be a fresh or previously used folder of the same run.
    """
    spark = edges.sparkSession
    e = cut(edges.select("src", "dst").distinct())
    done = _committed_levels(spark, folder)
    if done == 0:
        lvl0 = seeds.select("node_id").distinct().select(
            "node_id", F.col("node_id").alias("seed")
        )
        lvl0.write.mode("overwrite").parquet(f"{folder}/level=0")
        done = 1
    k = done - 1
    frontier = spark.read.parquet(f"{folder}/level={k}")
    more = not frontier.isEmpty()
    while more and (max_levels is None or k < max_levels):
        visited = spark.read.parquet(folder).select("node_id")
        cand = (
            e.join(frontier.select(F.col("node_id").alias("src"), "seed"), "src")
            .groupBy(F.col("dst").alias("node_id"))
            .agg(F.min("seed").alias("seed"))
        )
        obs = Observation(f"bfs_level_{id(cand)}_{k}")
        nxt = cand.join(visited, "node_id", "left_anti").observe(obs, F.count(F.lit(1)).alias("n"))
        path = f"{folder}/level={k + 1}"
        nxt.write.mode("overwrite").parquet(path)
        more = int(obs.get.get("n") or 0) > 0
        frontier = spark.read.parquet(path)
        k += 1
    return spark.read.parquet(folder).select(
        "node_id", F.col("level").cast("int").alias("dist"), "seed"
    )


def weighted_distances(edges: DataFrame, source: int) -> DataFrame:
    """``(node_id, dist)``: the least total ``weight`` from ``source`` to every vertex it reaches.

    ``edges`` are ``(src, dst, weight)`` with weights above 0.  Vertices whose
    distance fell in the last superstep offer shorter ways along their
    links, until none is shorter.  A source without a link reaches nothing.
    """
    unreached = float("inf")
    start = F.when(F.col("node_id") == source, F.lit(0.0)).otherwise(F.lit(unreached))
    program = VertexProgram(
        ["dist"],
        lambda vertex, offer: {"dist": F.least(vertex["dist"], offer)},
        lambda src, dst, edge: F.when(src["dist"] + edge["weight"] < dst["dist"], src["dist"] + edge["weight"]),
        "min",
    )
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("node_id")).distinct().withColumn("dist", start)
    result = run_vertex_program(vertices, edges, program, unreached, None, "out", ["weight"])
    return result.state.filter(F.col("dist") < unreached)
