"""The two web crawls merged into one graph by URL key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.steps import cut

from linkloom.functions.order import top_k
from linkloom.functions.text import host_of_key
from linkloom.operators.components import component_labels
from linkloom.operators.dense import dense_rank_ids
from linkloom.operators.rank import pagerank
from linkloom.plans import inputs
from linkloom.plans.publish import publishes
from linkloom.sources.crawl import keyed_pages


@publishes()
def merge_graph_vertices(spark: SparkSession, base: str) -> DataFrame:
    """One vertex per distinct URL key of both crawls, numbered densely in byte order."""
    k = keyed_pages(inputs.web_nodes(spark, base))
    per = k.groupBy("url_key").agg(
        F.bool_or(F.col("dataset") == "web_a").alias("in_a"),
        F.bool_or(F.col("dataset") == "web_b").alias("in_b"),
        F.count(F.lit(1)).alias("pages"),
    )
    ids = dense_rank_ids(per.select("url_key"), "url_key", "merged_id")
    return per.join(ids, "url_key").select("merged_id", "url_key", "in_a", "in_b", "pages")


def _page_ids(spark: SparkSession, base: str, merged: DataFrame) -> DataFrame:
    k = keyed_pages(inputs.web_nodes(spark, base))
    return k.join(merged.select("url_key", "merged_id"), "url_key").select("dataset", "node_id", "merged_id")


@publishes()
def merge_graph_edges(spark: SparkSession, base: str, merged: DataFrame | None = None) -> DataFrame:
    """Links of both crawls re-keyed to merged ids; repeats and self-loops kept."""
    if merged is None:
        merged = merge_graph_vertices(spark, base)
    ids = _page_ids(spark, base, merged)
    e = inputs.all_edges(spark, base).filter(F.col("dataset").isin(*inputs.WEB))
    s = ids.select("dataset", F.col("node_id").alias("src"), F.col("merged_id").alias("m_src"))
    d = ids.select("dataset", F.col("node_id").alias("dst"), F.col("merged_id").alias("m_dst"))
    return e.join(s, ["dataset", "src"]).join(d, ["dataset", "dst"]).select(
        "line_id", "dataset", F.col("m_src").alias("src"), F.col("m_dst").alias("dst")
    )


def cross_crawl_url_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Per host: URL keys only in web_a, only in web_b, or in both."""
    k = keyed_pages(inputs.web_nodes(spark, base))
    per = k.groupBy("url_key").agg(
        F.bool_or(F.col("dataset") == "web_a").alias("in_a"),
        F.bool_or(F.col("dataset") == "web_b").alias("in_b"),
    )
    return per.groupBy(host_of_key("url_key").alias("host")).agg(
        F.count_if(F.col("in_a") & ~F.col("in_b")).alias("a_only"),
        F.count_if(~F.col("in_a") & F.col("in_b")).alias("b_only"),
        F.count_if(F.col("in_a") & F.col("in_b")).alias("both"),
    )


def merged_crawl_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected components of the merged graph; isolated merged vertices label themselves."""
    merged = cut(merge_graph_vertices(spark, base))
    e = merge_graph_edges(spark, base, merged)
    lab = component_labels(merged.select(F.col("merged_id").alias("node_id")), e)
    return lab.select(F.col("node_id").alias("merged_id"), "component")


def merged_pagerank_top(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-ranked merged URLs after 20 PageRank steps."""
    merged = cut(merge_graph_vertices(spark, base))
    e = merge_graph_edges(spark, base, merged)
    r = pagerank(e, 20)
    t = top_k(r, "rank", "node_id", k)
    return t.join(merged.select(F.col("merged_id").alias("node_id"), "url_key"), "node_id").select(
        "position", F.col("node_id").alias("merged_id"), "url_key", "rank"
    )
