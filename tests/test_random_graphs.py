"""Generated graphs have the stated sizes and distributions and do not depend on how the work is dealt out."""

import math
from statistics import NormalDist

import pytest

from linkloom.operators.random_graphs import RMAT_SHARES, lognormal_degrees, lognormal_graph, rmat_graph


def test_rmat_digits_follow_their_shares(spark):
    n, e = 60_000, 20_000
    rows = rmat_graph(spark, n, e, seed=5).collect()
    assert len(rows) == e == len(set(rows))
    assert all(0 <= x < 1 << 16 for row in rows for x in row)
    for digit in range(16):
        counts = [0] * 4
        for src, dst in rows:
            counts[(src >> digit & 1) * 2 + (dst >> digit & 1)] += 1
        assert all(abs(c / e - share) < 3 / math.sqrt(e) for c, share in zip(counts, RMAT_SHARES, strict=True))


def test_rmat_takes_the_first_pairs_drawn(spark):
    few, more = (set(rmat_graph(spark, 1000, e, seed=1).collect()) for e in (300, 2500))
    assert len(few) == 300 and few < more
    assert few != set(rmat_graph(spark, 1000, 300, seed=2).collect())


@pytest.mark.parametrize("n, e", [(1, 1), (1, 0), (3, 16), (4, 16)])
def test_rmat_can_be_complete(spark, n, e):
    assert len(set(rmat_graph(spark, n, e).collect())) == e


def test_rmat_refuses_more_pairs_than_there_are(spark):
    with pytest.raises(ValueError):
        rmat_graph(spark, 4, 17)


@pytest.mark.parametrize("n", [40, 3000])
def test_lognormal_degrees_and_ends(spark, n):
    mu, sigma = 3.0, 1.0
    degrees = sorted(r.degree for r in lognormal_degrees(spark, n, mu, sigma, 7).collect())
    below = lambda x: NormalDist(mu, sigma).cdf(math.log(x)) if x > 0 else 0.0
    assert len(degrees) == n and degrees[-1] < n
    for x in set(degrees):
        expected = min(1, below(x + 1) / below(n))
        assert abs(sum(d <= x for d in degrees) / n - expected) < 2.5 / math.sqrt(n)
    edges = lognormal_graph(spark, n, mu, sigma, 7).collect()
    assert len(edges) == sum(degrees)
    for x in range(0, n, 1 + n // 50):
        assert abs(sum(d <= x for _, d in edges) / len(edges) - (x + 1) / n) < 2.5 / math.sqrt(len(edges))


def test_a_graph_of_one_vertex_has_no_links(spark):
    assert lognormal_graph(spark, 1).collect() == []


def test_same_rows_however_dealt(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    once = [sorted(make(spark).collect()) for make in (lambda s: rmat_graph(s, 500, 900), lambda s: lognormal_graph(s, 100))]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert once == [sorted(make(spark).collect()) for make in (lambda s: rmat_graph(s, 500, 900), lambda s: lognormal_graph(s, 100))]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
