"""Jobs over the trust/spam judgements of pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.plans import inputs
from linkloom.plans.publish import publishes
from linkloom.sources.labels import label_conflicts
from linkloom.sources.tables import read_table


@publishes()
def latest_seed_labels(spark: SparkSession, base: str) -> DataFrame:
    """The current judgement per page (latest wins, spam on a tie)."""
    return inputs.labels(spark, base)


def seed_label_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Pages judged both trusted and spam, with counts and the current label."""
    return label_conflicts(read_table(spark, base, "seed_labels"))


def labeled_vertices(spark: SparkSession, base: str, dataset: str = "web_a") -> DataFrame:
    """Every vertex of a web graph with its current label or 'unlabeled'."""
    v = inputs.vertices(spark, base, dataset).select("node_id")
    lab = inputs.labels(spark, base).select("node_id", "label", "labeled_at")
    return v.join(lab, "node_id", "left").select(
        "node_id", F.coalesce("label", F.lit("unlabeled")).alias("label"), "labeled_at"
    )


def spam_neighborhood(spark: SparkSession, base: str, dataset: str = "web_a", m: int = 3) -> DataFrame:
    """Pages linking to at least ``m`` distinct pages currently judged spam."""
    lab = inputs.labels(spark, base).select("node_id", "label")
    spam = lab.filter(F.col("label") == "spam").select(F.col("node_id").alias("dst"), F.lit(True).alias("is_spam"))
    e = inputs.edges(spark, base, dataset).filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    per = e.join(spam, "dst", "left").groupBy("src").agg(
        F.count_if(F.col("is_spam")).alias("spam_targets"), F.count(F.lit(1)).alias("out_links")
    ).filter(F.col("spam_targets") >= m)
    own = lab.select(F.col("node_id").alias("src"), F.col("label").alias("own_label"))
    return per.join(own, "src", "left").select(
        F.col("src").alias("node_id"), "spam_targets", "out_links", "own_label"
    )
