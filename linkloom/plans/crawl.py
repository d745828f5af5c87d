"""Jobs joining the link graphs with the crawled page rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.order import top_k
from linkloom.operators import graph as g
from linkloom.operators.steps import cut
from linkloom.plans import inputs
from linkloom.session import run_folder
from linkloom.sources.crawl import duplicate_urls, pages
from linkloom.sources.gexf import gexf_lines, write_gexf
from linkloom.sources.tables import spread, task_count


def duplicate_page_urls(spark: SparkSession, base: str) -> DataFrame:
    """URL keys that several page ids of one crawl carry."""
    return duplicate_urls(inputs.web_nodes(spark, base))


def vertex_age_flags(spark: SparkSession, base: str) -> DataFrame:
    """Old/new flag of every vertex of the two web graphs relative to the snapshot."""
    return inputs.age_flags(spark, base)


def triplets(spark: SparkSession, base: str, dataset: str = "web_a") -> DataFrame:
    """Each link with URL and host of both ends."""
    p = pages(inputs.web_nodes(spark, base), dataset)
    t = g.triplets(inputs.edges(spark, base, dataset), p, ["url", "host"])
    return t.select("line_id", "src", "dst", "src_url", "src_host", "dst_url", "dst_host")


def induced_subgraph(spark: SparkSession, base: str, dataset: str = "web_a") -> DataFrame:
    """Links whose two ends are crawled pages with a URL."""
    kept = pages(inputs.web_nodes(spark, base), dataset).filter(F.col("url").isNotNull())
    return g.induced_subgraph(inputs.edges(spark, base, dataset), kept).select("line_id", "src", "dst")


def host_link_graph(spark: SparkSession, base: str, dataset: str = "web_a") -> DataFrame:
    """Host-to-host link counts and distinct page pairs, by lower-cased hosts; links with an unlisted end are left out.

    Links are summed by source host and target page before the target's host
    is looked up, so a page with very many links doesn't end up in one task.
    """
    tasks = task_count(spark, base, "edge_lines")
    p = pages(inputs.web_nodes(spark, base), dataset).select("node_id", F.lower("host").alias("host"))
    pairs = spread(inputs.edges(spark, base, dataset), tasks, "src").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links"))
    from_hosts = pairs.join(p.select(F.col("node_id").alias("src"), F.col("host").alias("src_host")), "src")
    to_pages = (
        spread(from_hosts, tasks, "src_host", "dst")
        .groupBy("src_host", "dst")
        .agg(F.sum("links").alias("links"), F.count(F.lit(1)).alias("distinct_pairs"))
    )
    between = spread(to_pages, tasks, "dst").join(p.select(F.col("node_id").alias("dst"), F.col("host").alias("dst_host")), "dst")
    return between.groupBy("src_host", "dst_host").agg(
        F.sum("links").alias("links"), F.sum("distinct_pairs").alias("distinct_pairs")
    )


def top_linked_pages(spark: SparkSession, base: str, dataset: str = "web_a", k: int = 20) -> DataFrame:
    """The ``k`` most linked-to pages with URL and host."""
    ind = g.in_degrees(inputs.edges(spark, base, dataset)).withColumnRenamed("in_degree", "in_links")
    p = pages(inputs.web_nodes(spark, base), dataset).select("node_id", "url", "host")
    ranked = top_k(ind, "in_links", "node_id", k)
    return ranked.join(p, "node_id", "left").select("position", "node_id", "in_links", "url", "host")


def gexf_document(spark: SparkSession, base: str, dataset: str = "web_b") -> DataFrame:
    """GEXF lines with their ordering keys (see :mod:`linkloom.sources.gexf`)."""
    v = inputs.vertices(spark, base, dataset).select("node_id")
    p = pages(inputs.web_nodes(spark, base), dataset).select("node_id", F.col("url").alias("label"))
    return gexf_lines(v.join(p, "node_id", "left"), inputs.edges(spark, base, dataset))


def gexf_export(spark: SparkSession, base: str, dataset: str = "web_b", out: str | None = None) -> DataFrame:
    """One graph as GEXF 1.2 lines ``(section, text)``, also written as text files in document order.

    The files go to the folder ``out``, or to one under the checkpoint folder.
    """
    document = cut(gexf_document(spark, base, dataset))
    write_gexf(document, out or f"{run_folder(spark, 'gexf_export', base, dataset)}/{uuid.uuid4().hex}")
    return document.select("section", "text")
