"""Connected-component jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.components import component_labels, component_sizes
from linkloom.operators.graph import endpoints
from linkloom.operators.incremental import merge_components
from linkloom.operators.steps import cut
from linkloom.operators.strong import bow_tie
from linkloom.plans import inputs
from linkloom.plans.publish import publishes
from linkloom.sources.copurchase import copurchase_pairs, returned_bulk_filter
from linkloom.sources.tables import read_table


@publishes()
def connected_components(spark: SparkSession, base: str, dataset: str = "social") -> DataFrame:
    """Weakly connected components, labelled by their smallest vertex id."""
    e = cut(inputs.edges(spark, base, dataset))
    return component_labels(endpoints(e), e)


def component_members(spark: SparkSession, base: str, dataset: str = "social") -> DataFrame:
    """Each component with its size and ascending member list."""
    lab = connected_components(spark, base, dataset)
    return lab.groupBy("component").agg(
        F.count(F.lit(1)).alias("size"), F.array_sort(F.collect_list("node_id")).alias("members")
    )


def incremental_components(spark: SparkSession, base: str, dataset: str = "web_a") -> DataFrame:
    """Components after the feed's added links, merged from the snapshot's labels."""
    old = connected_components(spark, base, dataset)
    adds = inputs.clean_feed(spark, base).filter(
        (F.col("dataset") == dataset) & (F.col("op") == "add")
    ).select("src", "dst")
    return merge_components(old, adds)


def copurchase_components(spark: SparkSession, base: str) -> DataFrame:
    """Components of the co-purchase graph of returned bulk lines, with sizes."""
    e = cut(copurchase_pairs(read_table(spark, base, "lineitem"), returned_bulk_filter(30.0)))
    return component_sizes(component_labels(endpoints(e), e))


def bow_tie_regions(spark: SparkSession, base: str, dataset: str = "web_a") -> DataFrame:
    """Every page of a web graph with its strong component and its place relative to the largest one."""
    return bow_tie(inputs.edges(spark, base, dataset))
