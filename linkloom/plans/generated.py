"""Random graphs as large as a given one, to measure graph jobs on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.graph import endpoints
from linkloom.operators.random_graphs import lognormal_graph, rmat_graph
from linkloom.plans import inputs


def rmat_edges(spark: SparkSession, base: str, n: int | None = None, e: int | None = None, seed: int = 0) -> DataFrame:
    """An R-MAT graph; by default with as many vertices and different links as the follow graph."""
    if n is None:
        n = endpoints(inputs.edges(spark, base, "social")).count()
    if e is None:
        e = inputs.snapshot_pairs(spark, base, "social").count()
    return rmat_graph(spark, max(n, 1), e, seed)


def lognormal_edges(
    spark: SparkSession, base: str, n: int | None = None, mu: float = 4.0, sigma: float = 1.3, seed: int = 0
) -> DataFrame:
    """A graph with log-normal out-degrees; by default with as many vertices as the follow graph."""
    if n is None:
        n = endpoints(inputs.edges(spark, base, "social")).count()
    return lognormal_graph(spark, n, mu, sigma, seed)
