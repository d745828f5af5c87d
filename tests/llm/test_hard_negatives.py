"""Hard negatives against scores of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkloom.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, top string"


def expected(rows, anchors):
    out = set()
    whole = {r[0]: np.floor(np.array(r[1], np.float32).astype(float) * hn.SCALE) for r in rows}
    label = {r[0]: r[2] for r in rows}
    for a in filter(anchors, whole):
        scores = sorted((-int(v @ whole[a]), i) for i, v in whole.items() if i != a and len(v) == len(whole[a]))
        for p, positive in [(s, i) for s, i in scores if label[i] == label[a]][: hn.POSITIVES]:
            near = [(s, i) for s, i in scores if label[i] != label[a] and 80 * -p <= 100 * -s <= 100 * -p]
            out |= {(a, positive, k, i, -p, -s) for k, (s, i) in enumerate(near[: hn.NEGATIVES], 1)}
    return out


@pytest.mark.parametrize("tree_rows", [8192, 100])
def test_equal_to_all_pairs(spark, monkeypatch, tree_rows):
    """Clustered vectors with ties, repeated vectors and two lengths, in one tree or many."""
    monkeypatch.setattr(hn, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(hn, "ANCHOR_ROWS", 40)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8)) / 4
    rows = []
    for i in range(900):
        vector = (centres[i % 6] + rng.normal(size=8) / 20).astype(np.float32)[: 5 if i % 10 == 3 else 8]
        rows.append((i, [0.25] * 8 if i % 9 == 0 else vector.tolist(), int(rng.integers(3)), "x"))
    odd = [(None, [1.0], 1, "x"), (2000, None, 1, "x"), (2001, [1.0] * 8, None, "x"), (2002, [float("nan")] * 8, 1, "x"), (2003, [None] * 8, 1, "x"), (2004, [], 1, "x")]
    table = spark.createDataFrame([*rows, *odd, rows[0]], SCHEMA)
    found = hn.hard_negatives(table, F.col("vec_id") % 7 == 0)
    assert {tuple(r) for r in found.collect()} == expected(rows, lambda i: i % 7 == 0)
    assert found.count() == len(found.distinct().collect())
    assert hn.hard_negatives(table.limit(0), F.col("vec_id") % 7 == 0).count() == 0


def test_search_leaves_out_boxes():
    """In well separated groups only a few leaves are looked at."""
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(size=(6400, 3)) * 1000)
    vectors = vectors[hn.tiled(vectors)]
    looked = []
    tree = hn.Tree(vectors)
    tree.vectors = type("Counted", (), {"__getitem__": lambda _, leaf: looked.append(leaf) or vectors[leaf]})()
    ids, anchor = np.arange(6400), np.array([900.0, -500.0, 100.0])
    ((best),) = hn.best_rows(tree, ids, np.ones(6400, bool), anchor, [np.inf], 0, 5)
    assert sorted(-s for s, _ in best) == np.sort(-(vectors @ anchor))[:5].tolist()
    assert len(looked) < 20
