"""Edge-list ingestion: typed edges, quarantined lines and per-graph summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.graph import distinct_links as _distinct_links
from linkloom.operators.steps import StepStore, cut
from linkloom.plans import inputs
from linkloom.plans.publish import publishes
from linkloom.session import CODE_VERSION, input_fingerprint, run_folder
from linkloom.sources.edge_list import classify_lines, line_counts, rejected_lines


# Reference SQL (DuckDB dialect) for the parse, over a view ``edge_lines``:
# the same skip / valid rules, stated independently of the Spark parser.
PARSED_EDGES_SQL = r"""
WITH t AS (
  SELECT line_id, dataset, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS s
  FROM edge_lines
), f AS (
  SELECT line_id, dataset, s, string_split_regex(s, '[ \t\r]+') AS p FROM t
  WHERE s <> '' AND NOT starts_with(s, '#')
)
SELECT line_id, dataset, TRY_CAST(p[1] AS BIGINT) AS src, TRY_CAST(p[2] AS BIGINT) AS dst, 1 AS attr
FROM f
WHERE len(p) >= 2
  AND regexp_full_match(p[1], '[+-]?[0-9]+') AND regexp_full_match(p[2], '[+-]?[0-9]+')
  AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
"""

DISTINCT_EDGES_SQL = f"""
WITH e AS ({PARSED_EDGES_SQL})
SELECT dataset, src, dst, count(*) AS multiplicity, min(line_id) AS first_line_id
FROM e GROUP BY dataset, src, dst
"""


@publishes("status", "dataset")
def judged_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every edge line as ``valid`` (with ``src`` and ``dst``), ``rejected`` (with its text and the reason) or ``skipped``."""
    judged = classify_lines(inputs.lines(spark, base))
    bad = F.col("status") == "rejected"
    texts = (F.when(bad, F.col(c)).alias(c) for c in ("file", "line_no", "line", "reason"))
    return judged.select("status", "dataset", "line_id", "src", "dst", *texts)


def judged_line_counts(spark: SparkSession, base: str, lines: DataFrame | None = None) -> DataFrame:
    """Per graph the number of lines of each status, kept as a table; ``lines`` are those of ``judged_lines``."""
    store = StepStore(spark, run_folder(spark, "judged_line_counts", base, input_fingerprint(spark, base), CODE_VERSION))
    if store.committed(0):
        return store.load(0)
    lines = judged_lines(spark, base) if lines is None else lines
    return store.save(0, lines.groupBy("dataset", "status").agg(F.count(F.lit(1)).alias("lines")))


def edge_list_parse(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Valid edge lines of every graph as ``(line_id, dataset, src, dst, attr)``.

    The lines are parsed once into a table partitioned by status and graph
    (see ``judged_lines``; ``out`` names its folder), which keeps rejected
    lines with their reasons beside the edges.  The counts become a table too.
    """
    lines = judged_lines(spark, base, out=out)
    judged_line_counts(spark, base, lines)
    return lines.filter("status = 'valid'").select("line_id", "dataset", "src", "dst", F.lit(1).alias("attr"))


def bad_edge_lines(spark: SparkSession, base: str) -> DataFrame:
    """Rejected edge lines with the first reason they failed."""
    return rejected_lines(inputs.lines(spark, base))


def distinct_edges(spark: SparkSession, base: str) -> DataFrame:
    """One row per directed pair per graph with multiplicity and first line id."""
    return _distinct_links(inputs.all_edges(spark, base), ("dataset",))


def dataset_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per graph: line counts by status, distinct links, self-loops, vertices, max degrees."""
    raw = inputs.lines(spark, base)
    counts = line_counts(raw)
    e = cut(inputs.all_edges(spark, base))
    links = e.groupBy("dataset").agg(
        F.count_distinct("src", "dst").alias("distinct_links"),
        F.count_if(F.col("src") == F.col("dst")).alias("self_loops"),
    )
    verts = (
        e.select("dataset", F.explode(F.array("src", "dst")).alias("v"))
        .groupBy("dataset")
        .agg(F.count_distinct("v").alias("vertices"))
    )
    outd = e.groupBy("dataset", "src").count().groupBy("dataset").agg(F.max("count").alias("max_out_degree"))
    ind = e.groupBy("dataset", "dst").count().groupBy("dataset").agg(F.max("count").alias("max_in_degree"))
    out = counts
    for t in (links, verts, outd, ind):
        out = out.join(t, "dataset", "left")
    zero = ["distinct_links", "self_loops", "vertices", "max_out_degree", "max_in_degree"]
    return out.select(
        "dataset", "total_lines", "skipped_lines", "edges", "rejected_lines",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in zero],
    )


def graph_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Vertex set of each graph with whether it is a listed page and/or an edge endpoint."""
    return inputs.vertices(spark, base)


def unlisted_endpoints(spark: SparkSession, base: str) -> DataFrame:
    """Endpoints of the web graphs with no page row, with their link counts."""
    e = inputs.all_edges(spark, base).filter(F.col("dataset").isin(*inputs.WEB))
    ends = e.select("dataset", F.col("src").alias("node_id"), F.lit(1).alias("s"), F.lit(0).alias("d")).unionByName(
        e.select("dataset", F.col("dst").alias("node_id"), F.lit(0).alias("s"), F.lit(1).alias("d"))
    )
    c = ends.groupBy("dataset", "node_id").agg(
        F.sum("s").cast("bigint").alias("as_src"), F.sum("d").cast("bigint").alias("as_dst")
    )
    n = inputs.web_nodes(spark, base).select("dataset", "node_id")
    return c.join(n, ["dataset", "node_id"], "left_anti")
