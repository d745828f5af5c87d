"""Hop-distance jobs: single source, trusted seeds, and after the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.graph import endpoints
from linkloom.operators.incremental import repair_distances
from linkloom.operators.paths import bfs_levels, weighted_distances
from linkloom.plans import inputs
from linkloom.plans.publish import publishes
from linkloom.plans.ranking import trusted_seeds
from linkloom.session import CODE_VERSION, input_fingerprint, run_folder


def _folder(spark: SparkSession, job: str, base: str, *params) -> str:
    return run_folder(spark, job, base, input_fingerprint(spark, base), CODE_VERSION, *params)


def distances(spark: SparkSession, base: str, dataset: str = "web_a", source: int = 1) -> DataFrame:
    """``(node_id, dist)`` of every vertex reachable from ``source`` along directed links."""
    e = inputs.edges(spark, base, dataset)
    seeds = spark.range(1).select(F.lit(source).cast("bigint").alias("node_id"))
    d = bfs_levels(e, seeds, _folder(spark, "shortest_path", base, dataset, source))
    return d.select("node_id", F.col("dist").cast("double").alias("dist"))


@publishes()
def shortest_path(spark: SparkSession, base: str, dataset: str = "web_a", source: int = 1) -> DataFrame:
    """Hop distance from ``source`` to every reachable vertex."""
    return distances(spark, base, dataset, source)


def shortest_path_head(
    spark: SparkSession, base: str, dataset: str = "web_a", source: int = 1, k: int = 10
) -> DataFrame:
    """The ``k`` smallest vertex ids with their distance, +Infinity when unreachable."""
    v = endpoints(inputs.edges(spark, base, dataset)).orderBy("node_id").limit(k)
    d = distances(spark, base, dataset, source)
    return v.join(d, "node_id", "left").select(
        "node_id", F.coalesce("dist", F.lit(float("inf"))).alias("dist")
    )


def nearest_vertex(spark: SparkSession, base: str, dataset: str = "web_a", source: int = 1) -> DataFrame:
    """The reachable vertex other than the source with the smallest distance."""
    d = distances(spark, base, dataset, source).filter(F.col("node_id") != source)
    return d.orderBy("dist", "node_id").limit(1)


def distance_histogram(spark: SparkSession, base: str, dataset: str = "web_a", source: int = 1) -> DataFrame:
    """Number of reachable vertices at each distance."""
    return distances(spark, base, dataset, source).groupBy("dist").agg(F.count(F.lit(1)).alias("vertices"))


def trusted_reach(spark: SparkSession, base: str, dataset: str = "web_a") -> DataFrame:
    """Distance from the nearest trusted page, and the smallest such page."""
    e = inputs.edges(spark, base, dataset)
    seeds = trusted_seeds(spark, base).join(endpoints(e), "node_id", "left_semi")
    d = bfs_levels(e, seeds, _folder(spark, "trusted_reach", base, dataset))
    return d.select("node_id", "dist", F.col("seed").alias("nearest_seed"))


@publishes()
def incremental_shortest_path(
    spark: SparkSession, base: str, dataset: str = "web_a", source: int = 1
) -> DataFrame:
    """Distances after the change feed, repaired from the snapshot's distances."""
    old = distances(spark, base, dataset, source)
    new_pairs = inputs.grown_pairs(spark, base, dataset)
    d = repair_distances(old, new_pairs, source)
    return d.select("node_id", F.col("dist").cast("double").alias("dist"))


def weighted_shortest_path(spark: SparkSession, base: str, dataset: str = "web_a", source: int = 1) -> DataFrame:
    """Least total link weight from ``source`` to every page it reaches in the current web graph."""
    return weighted_distances(inputs.link_state(spark, base, dataset).select("src", "dst", "weight"), source)
