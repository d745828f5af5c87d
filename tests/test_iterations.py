"""Iterative operators on small graphs with results known beforehand or worked out by brute force."""

import heapq
import random

import pytest

from linkloom.operators import rank as R
from linkloom.operators.graph import endpoints, weighted_pairs
from linkloom.operators.paths import weighted_distances
from linkloom.operators.steps import StepStore

TREE = [(0, 1), (0, 5), (0, 8), (1, 2), (1, 4), (5, 2), (5, 6), (4, 8), (5, 8), (2, 3)]


def graph(spark, links):
    return spark.createDataFrame(links, "src bigint, dst bigint")


def random_links(nodes, links, seed):
    rng = random.Random(seed)
    return [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(links)]


def test_stopped_run_resumes_with_the_same_result(spark, tmp_path):
    edges = graph(spark, random_links(40, 160, 1))
    store = StepStore(spark, str(tmp_path / "run"))
    R.pagerank(edges, 7, store)
    assert store.last_committed() == 7
    resumed = {r.node_id: r["rank"] for r in R.pagerank(edges, 12, StepStore(spark, str(tmp_path / "run"))).collect()}
    assert resumed == pytest.approx({r.node_id: r["rank"] for r in R.pagerank(edges, 12).collect()}, rel=1e-12)


def test_changes_lead_to_the_ranks_of_a_full_run(spark):
    old = random_links(60, 240, 2)
    new = old[20:] + random_links(70, 25, 3) + [(5, i) for i in range(40)]
    previous = R.pagerank_converged(graph(spark, old), 1e-6)
    updated = {r.node_id: r["rank"] for r in R.pagerank_converged(graph(spark, new), 1e-5, previous).collect()}
    assert updated == pytest.approx({r.node_id: r["rank"] for r in R.pagerank_converged(graph(spark, new), 1e-8).collect()}, rel=1e-4)


def test_weighted_distances_equal_dijkstra(spark):
    rng = random.Random(4)
    links = {pair: rng.choice([0.1, 1.0, 2.5, 7.0]) for pair in random_links(50, 140, 5)}
    edges = spark.createDataFrame([(*p, w) for p, w in links.items()], "src bigint, dst bigint, weight double")
    dist, heap = {}, [(0.0, 0)]
    while heap:
        d, v = heapq.heappop(heap)
        if v not in dist:
            dist[v] = d
            for (a, b), w in links.items():
                if a == v:
                    heapq.heappush(heap, (d + w, b))
    assert {r.node_id: r.dist for r in weighted_distances(edges, 0).collect()} == pytest.approx(dist)
    assert weighted_distances(edges, 999).count() == 0
