"""PageRank family: fixed-step, converged, personalised, TrustRank, TunkRank.

All ranks are in the unnormalised form ``r = 0.15 + 0.85 * A r`` with
``A(v, u) = multiplicity(u->v) / out_degree(u)``; the mass of vertices
without out-edges is lost, as in the batch jobs this library replaces.

Converged variants stop when no vertex changed by more than
``rel_tol * (1 - alpha) / alpha / 2`` of its value in the last step: with
the iteration contracting by ``alpha`` per step, the remaining error of
each vertex is then within ``rel_tol`` of its value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import endpoints, out_degrees, weighted_pairs
from linkloom.operators.linear import linear_iterate, push_changes
from linkloom.operators.steps import StepStore, dealt

DAMPING = 0.85
RESET = 0.15


def _step_tol(rel_tol: float, alpha: float) -> float:
    return rel_tol * (1.0 - alpha) / alpha / 2.0


def _links(edges: DataFrame) -> DataFrame:
    """The weighted pairs of ``edges`` as a stored table."""
    return dealt(weighted_pairs(edges), "src", together=True)


def pagerank(edges: DataFrame, iterations: int = 20, store: StepStore | None = None) -> DataFrame:
    """``(node_id, rank)`` after ``iterations`` steps from rank 1.0."""
    pairs = _links(edges)
    state = endpoints(pairs).select("node_id", F.lit(RESET).alias("base"), F.lit(1.0).alias("x"))
    res = linear_iterate(state, pairs, DAMPING, steps=iterations, store=store)
    return res.state.select("node_id", F.col("x").alias("rank"))


def pagerank_converged(
    edges: DataFrame,
    rel_tol: float = 1e-4,
    previous: DataFrame | None = None,
    store: StepStore | None = None,
) -> DataFrame:
    """``(node_id, rank)`` within ``rel_tol`` (relative) of the exact fixed point.

    With ``previous`` ``(node_id, rank)`` - the converged ranks before the
    graph changed - only the changes are worked out and passed on.  Vertices
    missing there start at 0.15, vertices no longer in the graph are dropped.
    """
    pairs = _links(edges)
    v = endpoints(pairs)
    if previous is None:
        state = v.select("node_id", F.lit(RESET).alias("base"), F.lit(1.0).alias("x"))
    else:
        x = F.coalesce("rank", F.lit(RESET))
        state = v.join(previous.select("node_id", "rank"), "node_id", "left").select(
            "node_id", F.lit(RESET).alias("base"), x.alias("x")
        )
    ranks = push_changes(state, pairs, DAMPING, _step_tol(rel_tol, DAMPING), RESET, store, patient=True)
    return ranks.select("node_id", F.col("x").alias("rank"))


def personalized_pagerank(
    edges: DataFrame, source: int, rel_tol: float = 1e-4, store: StepStore | None = None
) -> DataFrame:
    """``(node_id, score)`` of ``p = 0.15 [v = s] + 0.85 A p`` for vertices reachable from ``s``."""
    pairs = _links(edges)
    base = F.when(F.col("node_id") == F.lit(source), F.lit(RESET)).otherwise(F.lit(0.0))
    state = endpoints(pairs).select("node_id", base.alias("base"), base.alias("x"))
    scores = push_changes(state, pairs, DAMPING, _step_tol(rel_tol, DAMPING), store=store)
    return scores.filter(F.col("x") > 0).select("node_id", F.col("x").alias("score"))


def _seed_state(edges: DataFrame, seeds: DataFrame, start: DataFrame | None) -> DataFrame:
    v = endpoints(edges)
    s = seeds.select("node_id").distinct().join(v, "node_id", "left_semi")
    n = s.count()
    if n == 0:
        raise ValueError("TrustRank needs at least one trusted seed among the vertices")
    d = v.join(s.withColumn("_seed", F.lit(True)), "node_id", "left").select(
        "node_id", F.when(F.col("_seed"), F.lit(1.0 / n)).otherwise(F.lit(0.0)).alias("d")
    )
    if start is not None:
        d = d.join(start.select("node_id", F.col("trust").alias("x0")), "node_id", "left")
        x = F.coalesce("x0", "d")
    else:
        x = F.col("d")
    return d.select("node_id", (F.lit(1.0 - DAMPING) * F.col("d")).alias("base"), x.alias("x"))


def trust_rank(
    edges: DataFrame, seeds: DataFrame, iterations: int = 20, store: StepStore | None = None
) -> DataFrame:
    """TrustRank (Gyongyi et al., VLDB 2004): trust spread from ``seeds`` for fixed steps.

    ``t0 = d``, ``t = 0.85 A t + 0.15 d`` with ``d`` uniform on the seeds.
    """
    pairs = _links(edges)
    res = linear_iterate(_seed_state(pairs, seeds, None), pairs, DAMPING, steps=iterations, store=store)
    return res.state.select("node_id", F.col("x").alias("trust"))


def trust_rank_converged(
    edges: DataFrame,
    seeds: DataFrame,
    rel_tol: float = 1e-4,
    previous: DataFrame | None = None,
    store: StepStore | None = None,
) -> DataFrame:
    """TrustRank fixed point within ``rel_tol``, or the changes since ``previous`` where given."""
    pairs = _links(edges)
    trust = push_changes(_seed_state(pairs, seeds, previous), pairs, DAMPING, _step_tol(rel_tol, DAMPING), 1e-9, store)
    return trust.select("node_id", F.col("x").alias("trust"))


def follow_pairs(edges: DataFrame) -> DataFrame:
    """Distinct follow pairs ``(src, dst)`` without self-loops."""
    return edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def _tunk_inputs(pairs: DataFrame):
    f = out_degrees(pairs).select(F.col("node_id").alias("src"), "out_degree")
    w = dealt(pairs.join(f, "src").select("src", "dst", (1.0 / F.col("out_degree")).alias("weight")), "src")
    base = w.groupBy(F.col("dst").alias("node_id")).agg(F.sum("weight").alias("base"))
    v = endpoints(w).join(base, "node_id", "left").select(
        "node_id", F.coalesce("base", F.lit(0.0)).alias("base")
    )
    return v, w


def tunk_rank(
    pairs: DataFrame, p: float = 0.5, iterations: int = 20, store: StepStore | None = None
) -> DataFrame:
    """TunkRank (Tunkelang 2009): ``I(x) = sum_{y follows x} (1 + p I(y)) / following(y)``.

    ``pairs`` are distinct follows ``(src follows dst)``; ``I0 = 0``.
    """
    v, w = _tunk_inputs(pairs)
    state = v.select("node_id", "base", F.lit(0.0).alias("x"))
    res = linear_iterate(state, w, p, steps=iterations, store=store)
    return res.state.select("node_id", F.col("x").alias("influence"))


def tunk_rank_converged(
    pairs: DataFrame,
    p: float = 0.5,
    rel_tol: float = 1e-6,
    previous: DataFrame | None = None,
    store: StepStore | None = None,
) -> DataFrame:
    """TunkRank fixed point within ``rel_tol``, or the changes since ``previous`` where given."""
    v, w = _tunk_inputs(pairs)
    if previous is not None:
        v = v.join(previous.select("node_id", F.col("influence").alias("x")), "node_id", "left")
        x = F.coalesce("x", "base")
    else:
        x = F.col("base")
    state = v.select("node_id", "base", x.alias("x"))
    influence = push_changes(state, w, p, _step_tol(rel_tol, p), 1e-9, store)
    return influence.select("node_id", F.col("x").alias("influence"))
