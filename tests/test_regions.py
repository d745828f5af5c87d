"""Strong components and bow-tie regions equal those found by trying every pair of vertices."""

import random

import pytest

from linkloom.operators.strong import bow_tie


def expected(edges):
    nodes = sorted({x for edge in edges for x in edge})
    reach = {v: {v} for v in nodes}
    around = {v: {v} for v in nodes}
    for _ in nodes:
        for a, b in edges:
            reach[a] |= reach[b]
            around[a] |= around[b]
            around[b] |= around[a]
    component = {v: min(w for w in reach[v] if v in reach[w]) for v in nodes}
    sizes = {c: sum(x == c for x in component.values()) for c in component.values()}
    core = min(sizes, key=lambda c: (-sizes[c], c))

    def region(v):
        if component[v] == core:
            return "core"
        if core in reach[v]:
            return "in"
        if v in reach[core]:
            return "out"
        return "tendril" if core in around[v] else "disconnected"

    return [(v, component[v], region(v)) for v in nodes]


def web(seed, nodes, links):
    rng = random.Random(seed)
    return [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(links)]


@pytest.mark.parametrize(
    "edges",
    [
        web(1, 60, 80) + [(100, 101), (101, 101)],
        [(i, i + 1) for i in range(12)] + [(-5, -7), (-7, -5)],
        [(3, 3)],
    ],
    ids=["random", "chain", "self-loop"],
)
def test_regions(spark, edges):
    df = spark.createDataFrame(edges + edges[:1], "src long, dst long")
    assert sorted(tuple(r) for r in bow_tie(df).collect()) == expected(edges)


def test_no_links(spark):
    assert bow_tie(spark.createDataFrame([], "src long, dst long")).collect() == []
