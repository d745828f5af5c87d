"""Graph jobs on a small web of seven pages, with every expected row worked out by hand."""

import pytest

from linkloom.plans import components, crawl, labels, merged, parsing, paths, ranking, shape, triangles


def test_local_clustering_of_a_triangle(spark, web):
    """Pages 1, 2 and 3 form the only triangle; 3 also has 9 as a neighbour."""
    found = triangles.local_clustering(spark, web, dataset="web_a")
    by_page = {r[0]: r[-1] for r in found.collect()}
    assert by_page[1] == by_page[2] == 1.0 and by_page[3] == pytest.approx(1 / 3)


def test_parsed_lines_are_one_table_by_status_and_graph(spark, web, tmp_path):
    out = str(tmp_path / "lines")
    for _ in range(2):
        edges = parsing.edge_list_parse(spark, web, out=out)
        assert sorted(r.line_id for r in edges.collect()) == [2, 3, 4, 5, 6, 8, 9]
    assert edges.columns == ["line_id", "dataset", "src", "dst", "attr"]
    assert [r.line for r in spark.read.parquet(f"{out}/status=rejected/dataset=web_a").collect()] == ["x1 2"]
    counts = {tuple(r) for r in parsing.judged_line_counts(spark, web).select("dataset", "status", "lines").collect()}
    assert counts == {("web_a", "valid", 5), ("web_a", "rejected", 1), ("web_a", "skipped", 1), ("web_b", "valid", 2)}


def test_gexf_export_writes_the_document_in_order(spark, web, tmp_path):
    out = str(tmp_path / "gexf")
    for _ in range(2):
        lines = crawl.gexf_export(spark, web, out=out)
    parts = sorted((tmp_path / "gexf").glob("part-*"))
    written = "".join(part.read_text() for part in parts).splitlines()
    assert sorted(written) == sorted("\n".join(r.text for r in lines.collect()).splitlines())
    sections = {line: r.section for r in lines.collect() for line in r.text.splitlines()}
    order = [sections[line] for line in written]
    assert [s for i, s in enumerate(order) if i == 0 or order[i - 1] != s] == ["head", "node", "mid", "edge", "tail"]


@pytest.mark.parametrize("job", [ranking.pagerank, ranking.trust_rank, paths.shortest_path])
def test_results_stay_as_tables_without_repeats(spark, web, tmp_path, job):
    out = str(tmp_path / "table")
    for _ in range(2):
        found = job(spark, web, out=out)
    rows = sorted(map(tuple, job(spark, web).collect()))
    assert rows and sorted(map(tuple, found.collect())) == rows
    assert sorted(map(tuple, spark.read.parquet(out).select(found.columns).collect())) == rows


def test_jobs_with_another_graph_or_bound(spark, web):
    members = components.component_members(spark, web, "web_a").collect()
    assert [tuple(r) for r in members] == [(1, 4, [1, 2, 3, 9])]
    assert [tuple(r) for r in triangles.triangle_buckets(spark, web, "web_a").collect()] == [(0, 3, 1)]
    assert [tuple(r) for r in triangles.triangle_buckets(spark, web, "web_a", width=3).collect()] == [(0, 0, 0)]
    assert [tuple(r) for r in labels.spam_neighborhood(spark, web, m=1).collect()] == [(3, 1, 2, None)]
    assert labels.spam_neighborhood(spark, web).count() == 0
