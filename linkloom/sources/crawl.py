"""Crawled page rows: keys of URLs and per-graph page attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.text import url_key


def pages(web_nodes: DataFrame, dataset: str) -> DataFrame:
    """Page rows ``(node_id, url, host, first_seen)`` of one crawl."""
    return web_nodes.filter(F.col("dataset") == dataset).select(
        "node_id", "url", "host", "first_seen"
    )


def keyed_pages(web_nodes: DataFrame) -> DataFrame:
    """``(dataset, node_id, url_key)`` for pages of web_a and web_b with a URL."""
    return (
        web_nodes.filter(F.col("dataset").isin("web_a", "web_b") & F.col("url").isNotNull())
        .select("dataset", "node_id", url_key("url").alias("url_key"))
    )


def duplicate_urls(web_nodes: DataFrame) -> DataFrame:
    """URL keys carried by more than one page id within one crawl.

    Grouping is by (dataset, url key); a key is carried by few ids, and the
    member list is the requested output, so collecting it is bounded by it.
    """
    k = web_nodes.filter(F.col("url").isNotNull()).select(
        "dataset", "node_id", url_key("url").alias("url_key")
    )
    return (
        k.groupBy("dataset", "url_key")
        .agg(F.count(F.lit(1)).alias("pages"), F.array_sort(F.collect_list("node_id")).alias("node_ids"))
        .filter(F.col("pages") > 1)
    )
