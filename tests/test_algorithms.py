"""Operators on small hand-built graphs against brute-force Python versions.

The graphs include repeated links, self-loops, a vertex without out-links
and two separate components.
"""

import itertools
import os
import tempfile
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from linkloom.operators import rank as R
from linkloom.operators.components import component_labels
from linkloom.operators.graph import endpoints, simple_undirected
from linkloom.operators.paths import bfs_levels
from linkloom.operators.triangles import vertex_triangles
from linkloom.sources.edge_list import classify_lines

EDGES = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 3), (1, 2), (6, 6), (7, 8), (8, 9), (9, 7), (2, 10), (10, 11)]


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(EDGES, "src bigint, dst bigint")


def brute_pagerank(edges, steps):
    nodes = sorted({v for e in edges for v in e})
    out = defaultdict(int)
    for s, _ in edges:
        out[s] += 1
    x = {v: 1.0 for v in nodes}
    for _ in range(steps):
        m = defaultdict(float)
        for s, d in edges:
            m[d] += x[s] / out[s]
        x = {v: 0.15 + 0.85 * m[v] for v in nodes}
    return x


def test_pagerank_matches_power_iteration(edges):
    got = {r["node_id"]: r["rank"] for r in R.pagerank(edges, 20).collect()}
    want = brute_pagerank(EDGES, 20)
    assert got.keys() == want.keys()
    for v in want:
        assert got[v] == pytest.approx(want[v], rel=1e-9)


def test_pagerank_converged_is_fixed_point(edges):
    got = {r["node_id"]: r["rank"] for r in R.pagerank_converged(edges, 1e-8).collect()}
    want = brute_pagerank(EDGES, 300)
    for v in want:
        assert got[v] == pytest.approx(want[v], rel=1e-6)


def test_tunk_rank_matches_definition(spark, edges):
    pairs = R.follow_pairs(edges)
    got = {r["node_id"]: r["influence"] for r in R.tunk_rank(pairs, 0.5, 20).collect()}
    ps = sorted({(s, d) for s, d in EDGES if s != d})
    following = defaultdict(int)
    for s, _ in ps:
        following[s] += 1
    nodes = {v for p in ps for v in p}
    x = {v: 0.0 for v in nodes}
    for _ in range(20):
        nx = {v: 0.0 for v in nodes}
        for y, t in ps:
            nx[t] += (1 + 0.5 * x[y]) / following[y]
        x = nx
    assert got.keys() == x.keys()
    for v in x:
        assert got[v] == pytest.approx(x[v], rel=1e-9, abs=1e-12)


def test_components_match_union_find(spark, edges):
    vert = endpoints(edges).unionByName(spark.createDataFrame([(99,)], "node_id bigint"))
    got = {r["node_id"]: r["component"] for r in component_labels(vert, edges).collect()}
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            a = parent[a]
        return a

    for s, d in EDGES + [(99, 99)]:
        ra, rb = find(s), find(d)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in parent:
        members[find(v)].append(v)
    want = {v: min(ms) for ms in members.values() for v in ms}
    assert got == want


def test_bfs_matches_python(spark, edges):
    folder = tempfile.mkdtemp(prefix="bfs-", dir="/tmp")
    seeds = spark.createDataFrame([(1,)], "node_id bigint")
    got = {r["node_id"]: r["dist"] for r in bfs_levels(edges, seeds, os.path.join(folder, "run")).collect()}
    adj = defaultdict(set)
    for s, d in EDGES:
        adj[s].add(d)
    dist, q = {1: 0}, deque([1])
    while q:
        u = q.popleft()
        for w in adj[u]:
            if w not in dist:
                dist[w] = dist[u] + 1
                q.append(w)
    assert got == dist


def test_triangles_match_brute_force(spark, edges):
    got = {r["node_id"]: r["triangles"] for r in vertex_triangles(simple_undirected(edges)).collect()}
    und = {(min(s, d), max(s, d)) for s, d in EDGES if s != d}
    nodes = {v for p in und for v in p}
    want = {v: 0 for v in nodes}
    for a, b, c in itertools.combinations(sorted(nodes), 3):
        if (a, b) in und and (a, c) in und and (b, c) in und:
            for v in (a, b, c):
                want[v] += 1
    assert got == want


def test_parse_rules_on_odd_lines(spark):
    # made-up lines covering every rule of the edge-list format
    lines = [
        (1, "1\t2"), (2, "  3   4  "), (3, "5 6 0.5"), (4, "# comment"), (5, ""), (6, " \t\r"),
        (7, "7"), (8, "x8 9"), (9, "1,2"), (10, "1.0 2"), (11, "0x1F 2"), (12, "１ 2"),
        (13, "99999999999999999999 1"), (14, "-3 +4"), (15, "007 8\r"), (16, "1 2 3 4"),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, line string")
    got = {r["line_id"]: (r["status"], r["reason"], r["src"], r["dst"]) for r in classify_lines(df).collect()}
    assert got[1] == ("valid", None, 1, 2)
    assert got[2] == ("valid", None, 3, 4)
    assert got[3] == ("valid", None, 5, 6)
    assert got[4][0] == got[5][0] == got[6][0] == "skipped"
    assert got[7][:2] == got[9][:2] == ("rejected", "too_few_fields")
    for k in (8, 10, 11, 12):
        assert got[k][:2] == ("rejected", "bad_number"), k
    assert got[13][:2] == ("rejected", "out_of_range")
    assert got[14] == ("valid", None, -3, 4)
    assert got[15] == ("valid", None, 7, 8)
    assert got[16] == ("valid", None, 1, 2)


EVENTS = [
    # (event_id, t, src, dst, op, weight): replay of 2, late remove, reweight after re-add
    (1, 1, 1, 2, "add", 2.0),
    (2, 2, 1, 3, "add", 1.0),
    (2, 2, 1, 3, "add", 1.0),
    (3, 5, 1, 2, "remove", None),
    (4, 3, 1, 2, "reweight", 4.0),
    (5, 6, 2, 3, "reweight", 0.5),
    (6, 7, 3, 4, "remove", None),
    (7, 8, 5, 6, "reweight", 3.0),
]
SNAPSHOT = [(2, 3), (3, 4)]


def brute_state():
    links = {p: 1.0 for p in SNAPSHOT}
    for _, _, s, d, op, w in sorted(set(EVENTS), key=lambda e: (e[1], e[0])):
        if op == "add":
            links[(s, d)] = w
        elif op == "remove":
            links.pop((s, d), None)
        elif (s, d) in links:
            links[(s, d)] = w
    return {p: (w, 1.0 if p in SNAPSHOT else -1.0) for p, w in links.items()}


def _events_df(spark):
    rows = [(i, t, "g", s, d, op, w) for i, t, s, d, op, w in EVENTS]
    df = spark.createDataFrame(rows, "event_id bigint, t long, dataset string, src bigint, dst bigint, op string, weight double")
    return df.withColumn("event_time", F.timestamp_seconds("t")).drop("t")
