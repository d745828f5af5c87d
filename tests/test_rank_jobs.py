"""Rank jobs on the small web, against the same ranks worked out in plain Python."""

import random
from collections import Counter

import pytest

from linkloom.operators import rank
from linkloom.operators.steps import StepStore
from linkloom.plans import merged, ranking

SNAPSHOT = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 9)]
IS_NEW = {1: False, 2: False, 3: True, 9: True}
SEEDS = {1: 0.5, 2: 0.5}


def iterated(links, base, start, damping=0.85, steps=300):
    """``x = base + damping * A x`` repeated ``steps`` times; ``base`` and ``start`` map a vertex to a number."""
    out = Counter(src for src, _ in links)
    x = {v: start(v) for link in links for v in link}
    for _ in range(steps):
        new = {v: base(v) for v in x}
        for src, dst in links:
            new[dst] += damping * x[src] / out[src]
        x = new
    return x


def pagerank(links, steps=300):
    return iterated(links, lambda v: 0.15, lambda v: 1.0, steps=steps)


def trust(links, steps=300):
    return iterated(links, lambda v: 0.15 * SEEDS.get(v, 0.0), lambda v: SEEDS.get(v, 0.0), steps=steps)


def found(df):
    return {r[0]: r[1] for r in df.collect()}


def test_fixed_steps(spark, web):
    assert found(ranking.pagerank(spark, web)) == pytest.approx(pagerank(SNAPSHOT, 20))
    assert found(ranking.trust_rank(spark, web)) == pytest.approx(trust(SNAPSHOT, 20))
    assert found(ranking.host_pagerank(spark, web)) == pytest.approx({"a.org": 1.0, "b.org": 1.0})


def test_converged_ranks_take_few_tables(spark, tmp_path):
    rng = random.Random(6)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(240)]
    store = StepStore(spark, str(tmp_path / "run"))
    ranks = rank.pagerank_converged(spark.createDataFrame(links, "src bigint, dst bigint"), store=store)
    assert found(ranks) == pytest.approx(pagerank(links), rel=1e-4)
    # 0.85 ** 60 is still above the tolerance, so one table for each plain push would be over 60
    assert store.last_committed() <= 30


def test_highest_ranks_with_their_pages(spark, web):
    ranks = pagerank(SNAPSHOT, 20)
    rows = ranking.pagerank_top(spark, web, k=3).collect()
    order = sorted(ranks, key=lambda v: (-ranks[v], v))[:3]
    assert [r.node_id for r in sorted(rows)] == order and [r.position for r in sorted(rows)] == [1, 2, 3]
    assert {r.node_id: r.url for r in rows}[2] == "http://b.org/x"
    ranks = pagerank([(0, 1), (0, 1), (0, 2), (2, 2)], 20)
    rows = sorted(merged.merged_pagerank_top(spark, web).collect())
    assert [r.merged_id for r in rows] == sorted(ranks, key=lambda v: (-ranks[v], v))
    assert {r.merged_id: r.rank for r in rows} == pytest.approx(ranks)


def settled(cur, message, tol):
    new = 0.15 + 0.85 * message
    return (cur if abs(new - cur) > tol else new, new)


def stepped(links, update, send):
    """States ``(prev, cur)`` and messaged vertices by step; ``links`` are ``(src, dst, weight, weight before)``."""
    state = {v: update(v, 1.0, 1.0, 0.0) for link in links for v in link[:2]}
    active, log = set(state), []
    while len(log) < 40:
        messages = Counter()
        for src, dst, *weights in links:
            sent = send(dst, *state[src], *weights) if src in active else None
            if sent is not None:
                messages[dst] += sent
        if not messages:
            break
        state |= {v: update(v, *state[v], message) for v, message in messages.items()}
        active = set(messages)
        log.append((len(log) + 1, len(active)))
    return state, log


def delta_update(v, prev, cur, message):
    if IS_NEW[v]:
        return settled(cur, message, 0.01)
    return cur, cur + message if abs(message) > 0.01 else cur


def delta_send(dst, prev, cur, weight, before):
    moved = abs(prev - cur) > 0.01
    if not IS_NEW[dst] and before == -1:
        return cur * weight
    if not IS_NEW[dst] and before != weight:
        return cur * (weight - before)
    if moved:
        return cur * weight if IS_NEW[dst] else abs(cur - prev) * weight
    return None


WEIGHTED = [(1, 2, 1.0, None), (2, 3, 1.0, None), (3, 1, 0.5, None), (3, 9, 0.5, None)]
PROGRAMS = {
    "threshold": (
        ranking.threshold_pagerank,
        ranking.threshold_pagerank_log,
        WEIGHTED,
        lambda v, prev, cur, message: settled(cur, message, 0.1),
        lambda dst, prev, cur, weight, _: cur * weight if abs(prev - cur) > 1e-6 else None,
    ),
    "frozen": (
        ranking.frozen_pagerank,
        ranking.frozen_pagerank_log,
        WEIGHTED,
        lambda v, prev, cur, message: settled(cur, message, 0.01) if IS_NEW[v] else (prev, cur),
        lambda dst, prev, cur, weight, _: cur * weight if IS_NEW[dst] and abs(prev - cur) > 0.01 else None,
    ),
    # the feed removed 2 -> 3, added 2 -> 1 and gave 1 -> 2 another weight, which is still all that leaves page 1
    "delta": (
        ranking.delta_pagerank,
        ranking.delta_pagerank_log,
        [(1, 2, 1.0, 1.0), (2, 1, 1.0, -1), (3, 1, 0.5, 0.5), (3, 9, 0.5, 0.5)],
        delta_update,
        delta_send,
    ),
}


@pytest.mark.parametrize("name", PROGRAMS)
def test_settling_ranks_and_their_steps(spark, web, name):
    job, log_job, links, update, send = PROGRAMS[name]
    state, log = stepped(links, update, send)
    rows = {r.node_id: (r.prev, r.cur) for r in job(spark, web).collect()}
    assert rows.keys() == state.keys()
    assert all(rows[v] == pytest.approx(state[v]) for v in state)
    assert sorted(map(tuple, log_job(spark, web).collect())) == log
