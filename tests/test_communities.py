"""Communities, core numbers, suggestions and spanning forests against plain Python or SQL on small random graphs."""

import random

import duckdb
import pytest
from linkloom.operators.forest import spanning_forest


@pytest.fixture(scope="module")
def edges():
    rng = random.Random(4)
    dense = [(rng.randrange(12), rng.randrange(12)) for _ in range(70)]
    loose = [(int(60 * rng.random() ** 2), rng.randrange(60)) for _ in range(150)]
    return dense + loose + [(100, 101), (101, 100), (102, 102), (200, 0)]


@pytest.fixture(scope="module")
def links(spark, edges):
    return spark.createDataFrame(edges, "src long, dst long")


def test_forest_equals_adding_links_in_order(spark, edges):
    rng = random.Random(9)
    weighted = [(a, b, float(rng.randint(1, 4))) for a, b in edges]
    lightest = {}
    for a, b, w in weighted:
        key = (min(a, b), max(a, b))
        if a != b:
            lightest[key] = min(w, lightest.get(key, w))
    tree, wanted = {v: v for key in lightest for v in key}, []
    for (a, b), w in sorted(lightest.items(), key=lambda item: (item[1], item[0])):
        if tree[a] != tree[b]:
            wanted.append((a, b, w))
            tree = {v: tree[a] if t == tree[b] else t for v, t in tree.items()}
    got = spanning_forest(spark.createDataFrame(weighted, "src long, dst long, weight double"))
    assert sorted(map(tuple, got.collect())) == sorted(wanted)
