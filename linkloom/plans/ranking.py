"""Rank jobs: PageRank variants, TrustRank, TunkRank and their incremental forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.order import top_k
from linkloom.operators import graph as g
from linkloom.operators import rank as R
from linkloom.operators import threshold as T
from linkloom.operators.dense import dense_rank_ids
from linkloom.operators.steps import StepStore, cut
from linkloom.operators.vertex_program import ProgramResult, VertexProgram, log_frame, run_vertex_program
from linkloom.plans import inputs
from linkloom.plans.publish import publishes
from linkloom.plans.crawl import host_link_graph
from linkloom.session import CODE_VERSION, input_fingerprint, run_folder
from linkloom.sources.copurchase import copurchase_pairs
from linkloom.sources.crawl import pages
from linkloom.sources.tables import read_table


def _store(spark: SparkSession, job: str, base: str, *params) -> StepStore:
    fp = input_fingerprint(spark, base)
    return StepStore(spark, run_folder(spark, job, base, fp, CODE_VERSION, *params))


# ---------------------------------------------------------------- PageRank


@publishes()
def pagerank(spark: SparkSession, base: str, dataset: str = "web_a", iterations: int = 20) -> DataFrame:
    """Fixed-step PageRank; every step is committed, so a stopped run resumes."""
    e = inputs.edges(spark, base, dataset)
    return R.pagerank(e, iterations, _store(spark, "pagerank", base, dataset, iterations))


def pagerank_top(spark: SparkSession, base: str, dataset: str = "web_a", k: int = 10) -> DataFrame:
    """The ``k`` highest-ranked pages (20 steps) with their URL."""
    r = pagerank(spark, base, dataset, 20)
    t = top_k(r, "rank", "node_id", k)
    p = pages(inputs.web_nodes(spark, base), dataset).select("node_id", "url")
    return t.join(p, "node_id", "left").select("position", "node_id", "rank", "url")


def pagerank_converged(spark: SparkSession, base: str, dataset: str = "web_a", rel_tol: float = 1e-4) -> DataFrame:
    """PageRank within ``rel_tol`` of its fixed point; resumable."""
    e = inputs.edges(spark, base, dataset)
    store = _store(spark, "pagerank_converged", base, dataset, rel_tol)
    return R.pagerank_converged(e, rel_tol, store=store)


def host_pagerank(spark: SparkSession, base: str, dataset: str = "web_a", iterations: int = 20) -> DataFrame:
    """PageRank over distinct host-to-host links (within-host links dropped)."""
    h = cut(host_link_graph(spark, base, dataset).filter(F.col("src_host") != F.col("dst_host")))
    ids = dense_rank_ids(h.select(F.explode(F.array("src_host", "dst_host")).alias("host")).distinct(), "host", "hid")
    e = (
        h.join(ids.select(F.col("host").alias("src_host"), F.col("hid").alias("src")), "src_host")
        .join(ids.select(F.col("host").alias("dst_host"), F.col("hid").alias("dst")), "dst_host")
        .select("src", "dst")
    )
    r = R.pagerank(e, iterations)
    return r.join(ids.select(F.col("hid").alias("node_id"), "host"), "node_id").select("host", "rank")


def copurchase_pagerank_top(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most central parts of the co-purchase graph (20 PageRank steps)."""
    e = copurchase_pairs(read_table(spark, base, "lineitem"))
    r = R.pagerank(e, 20)
    return top_k(r, "rank", "node_id", k).select(
        "position", F.col("node_id").alias("partkey"), "rank"
    )


# ------------------------------------------------------ threshold family


def _threshold_run(spark: SparkSession, base: str, dataset: str) -> ProgramResult:
    e = cut(inputs.edges(spark, base, dataset))
    return T.threshold_pagerank(g.endpoints(e), g.weighted_pairs(e))


def threshold_pagerank(spark: SparkSession, base: str, dataset: str = "web_a") -> DataFrame:
    """Threshold PageRank (tol 0.1, send_tol 1e-6, at most 40 message steps)."""
    return _threshold_run(spark, base, dataset).state.select("node_id", "prev", "cur")


def threshold_pagerank_log(spark: SparkSession, base: str, dataset: str = "web_a") -> DataFrame:
    """Messaged vertices per superstep of :func:`threshold_pagerank`."""
    return log_frame(spark, _threshold_run(spark, base, dataset).log)


def _frozen_run(spark: SparkSession, base: str, dataset: str) -> ProgramResult:
    e = cut(inputs.edges(spark, base, dataset))
    flags = inputs.age_flags(spark, base, dataset).select("node_id", "is_new")
    v = g.endpoints(e).join(flags, "node_id", "left").select("node_id", F.coalesce("is_new", F.lit(True)).alias("is_new"))
    return T.frozen_pagerank(v, g.weighted_pairs(e))


def frozen_pagerank(spark: SparkSession, base: str, dataset: str = "web_a") -> DataFrame:
    """Threshold PageRank with old pages frozen at 1.0 (tol 0.01, send_tol 0.01)."""
    return _frozen_run(spark, base, dataset).state.select("node_id", "prev", "cur", "is_new")


def frozen_pagerank_log(spark: SparkSession, base: str, dataset: str = "web_a") -> DataFrame:
    """Messaged vertices per superstep of :func:`frozen_pagerank`."""
    return log_frame(spark, _frozen_run(spark, base, dataset).log)


def delta_inputs(spark: SparkSession, base: str, dataset: str = "web_a"):
    """Vertices with age flags and current links with current and previous weights.

    Weights are normalised per source: ``weight = w / sum of w out of src`` on
    the current links, ``prev_weight = 1 / out_degree`` in the snapshot for
    links that existed there and -1 for new links.
    """
    links = inputs.link_state(spark, base, dataset)
    snap = inputs.snapshot_pairs(spark, base, dataset)
    snap_out = g.out_degrees(snap).select(F.col("node_id").alias("src"), F.col("out_degree").alias("n0"))
    tot = links.groupBy("src").agg(F.sum("weight").alias("wsum"))
    e = links.join(tot, "src").join(snap_out, "src", "left").select(
        "src",
        "dst",
        (F.col("weight") / F.col("wsum")).alias("weight"),
        F.when(F.col("prev_weight") == 1.0, 1.0 / F.col("n0")).otherwise(F.lit(-1.0)).alias("prev_weight"),
    )
    flags = inputs.age_flags(spark, base, dataset).select("node_id", "is_new")
    v = g.endpoints(e).join(flags, "node_id", "left").select(
        "node_id", F.coalesce("is_new", F.lit(True)).alias("is_new")
    )
    return v, e


def _delta_run(spark: SparkSession, base: str, dataset: str) -> ProgramResult:
    v, e = delta_inputs(spark, base, dataset)
    return T.delta_pagerank(v, e)


def delta_pagerank(spark: SparkSession, base: str, dataset: str = "web_a") -> DataFrame:
    """Delta PageRank over the links after the change feed."""
    return _delta_run(spark, base, dataset).state.select("node_id", "prev", "cur", "is_new")


def delta_pagerank_log(spark: SparkSession, base: str, dataset: str = "web_a") -> DataFrame:
    """Messaged vertices per superstep of :func:`delta_pagerank`."""
    return log_frame(spark, _delta_run(spark, base, dataset).log)


# ------------------------------------------------------------ personalised


def default_source(e: DataFrame) -> int:
    """The vertex with the most distinct out-neighbours, ties to the smaller id."""
    d = e.select("src", "dst").distinct().groupBy("src").count()
    row = d.orderBy(F.col("count").desc(), F.col("src").asc()).first()
    if row is None:
        raise ValueError("the graph has no edges")
    return int(row["src"])


def personalized_pagerank(
    spark: SparkSession, base: str, dataset: str = "cite", source: int | None = None
) -> DataFrame:
    """Personalised PageRank scores of all vertices reachable from ``source``."""
    e = cut(inputs.edges(spark, base, dataset))
    s = default_source(e) if source is None else source
    return R.personalized_pagerank(e, s, store=_store(spark, "personalized_pagerank", base, dataset, s))


def personalized_pagerank_top(
    spark: SparkSession, base: str, dataset: str = "cite", source: int | None = None
) -> DataFrame:
    """The vertex other than the source with the highest personalised score."""
    e = inputs.edges(spark, base, dataset)
    s = default_source(e) if source is None else source
    p = personalized_pagerank(spark, base, dataset, s).filter(F.col("node_id") != s)
    return top_k(p, "score", "node_id", 1).select("node_id", "score")


# ---------------------------------------------------------------- trust


def trusted_seeds(spark: SparkSession, base: str) -> DataFrame:
    return inputs.labels(spark, base).filter(F.col("label") == "trusted").select("node_id")


@publishes()
def trust_rank(spark: SparkSession, base: str, dataset: str = "web_a", iterations: int = 20) -> DataFrame:
    """TrustRank from the pages currently judged trusted (fixed steps)."""
    e = inputs.edges(spark, base, dataset)
    store = _store(spark, "trust_rank", base, dataset, iterations)
    return R.trust_rank(e, trusted_seeds(spark, base), iterations, store)


def incremental_trust_rank(spark: SparkSession, base: str, dataset: str = "web_a") -> DataFrame:
    """TrustRank fixed point after the change feed, warm-started from the snapshot's."""
    seeds = trusted_seeds(spark, base)
    old = R.trust_rank_converged(
        inputs.snapshot_pairs(spark, base, dataset), seeds,
        store=_store(spark, "trust_rank_snapshot", base, dataset),
    )
    new = R.trust_rank_converged(
        inputs.grown_pairs(spark, base, dataset), seeds, previous=old,
        store=_store(spark, "trust_rank_grown", base, dataset),
    )
    return new


# ------------------------------------------------------------- TunkRank


def tunk_rank(spark: SparkSession, base: str, p: float = 0.5, iterations: int = 20) -> DataFrame:
    """TunkRank influence of every member of the follow graph."""
    pairs = cut(R.follow_pairs(inputs.edges(spark, base, "social")))
    return R.tunk_rank(pairs, p, iterations, _store(spark, "tunk_rank", base, p, iterations))


def tunk_rank_top(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most influential members with their number of followers."""
    pairs = R.follow_pairs(inputs.edges(spark, base, "social"))
    infl = tunk_rank(spark, base)
    t = top_k(infl, "influence", "node_id", k)
    fol = pairs.groupBy(F.col("dst").alias("node_id")).agg(F.count(F.lit(1)).alias("followers"))
    return t.join(fol, "node_id", "left").select(
        "position", "node_id", "influence", F.coalesce("followers", F.lit(0)).alias("followers")
    )


def incremental_tunk_rank(old_edges: DataFrame, new_edges: DataFrame, p: float = 0.5) -> DataFrame:
    """TunkRank fixed point after follows arrive, warm-started from the old graph's.

    ``old_edges`` are the follows before, ``new_edges`` the follows that
    arrived since; both are ``(src, dst)``.
    """
    old_pairs = R.follow_pairs(old_edges)
    prev = R.tunk_rank_converged(old_pairs, p)
    grown = R.follow_pairs(old_edges.select("src", "dst").unionByName(new_edges.select("src", "dst")))
    return R.tunk_rank_converged(grown, p, previous=prev)


# ------------------------------------------------------- incremental rank


@publishes()
def snapshot_ranks(spark: SparkSession, base: str, dataset: str = "web_a") -> DataFrame:
    """Converged ranks of the snapshot's distinct links (the previous result)."""
    return R.pagerank_converged(
        inputs.snapshot_pairs(spark, base, dataset),
        store=_store(spark, "pagerank_snapshot", base, dataset),
    )


@publishes()
def incremental_pagerank(spark: SparkSession, base: str, dataset: str = "web_a") -> DataFrame:
    """Converged ranks after the change feed, started from the snapshot's ranks."""
    old = snapshot_ranks(spark, base, dataset)
    return R.pagerank_converged(
        inputs.grown_pairs(spark, base, dataset), previous=old,
        store=_store(spark, "pagerank_grown", base, dataset),
    )


def rank_movers(spark: SparkSession, base: str, dataset: str = "web_a", k: int = 20) -> DataFrame:
    """The ``k`` pages whose converged rank changed most through the change feed."""
    old = snapshot_ranks(spark, base, dataset).withColumnRenamed("rank", "old_rank")
    new = incremental_pagerank(spark, base, dataset).withColumnRenamed("rank", "new_rank")
    j = old.join(new, "node_id", "full_outer").select(
        "node_id",
        F.coalesce("old_rank", F.lit(0.0)).alias("old_rank"),
        F.coalesce("new_rank", F.lit(0.0)).alias("new_rank"),
    ).withColumn("change", F.col("new_rank") - F.col("old_rank")).withColumn("abs_change", F.abs("change"))
    return top_k(j, "abs_change", "node_id", k).select("position", "node_id", "old_rank", "new_rank", "change")


# --------------------------------------------------- generic vertex program


def vertex_program_iteration(spark: SparkSession, base: str, dataset: str = "social") -> DataFrame:
    """Smallest id upstream of every vertex, as a vertex program with active sets.

    State ``label`` starts at the vertex's own id; a vertex messaged in the
    previous step sends its label along out-edges where it is smaller than
    the destination's; messages merge by ``min``.  Returns the final labels
    with the number of supersteps that carried messages.
    """
    e = cut(inputs.edges(spark, base, dataset).select("src", "dst"))
    v = g.endpoints(e).select("node_id", F.col("node_id").alias("label"))
    prog = VertexProgram(
        ["label"],
        lambda s, m: {"label": F.least(s["label"], F.coalesce(m, s["label"]))},
        lambda src, dst, _e: F.when(src["label"] < dst["label"], src["label"]),
        "min",
    )
    res = run_vertex_program(v, e, prog, None, None, "out")
    steps = len(res.log)
    return res.state.select(
        "node_id", F.col("label").alias("min_upstream"), F.lit(steps).alias("supersteps")
    )
