"""Spark jobs against independently written DuckDB SQL on the small tables."""

import pytest

from helpers import duck, duck_rows, rows
from linkloom.plans import parsing, shape, triangles

CASES = [
    (parsing.edge_list_parse, parsing.PARSED_EDGES_SQL),
    (parsing.distinct_edges, parsing.DISTINCT_EDGES_SQL),
    (shape.out_degrees, shape.OUT_DEGREES_SQL),
    (shape.degree_sequence, shape.DEGREE_SEQUENCE_SQL),
    (shape.edge_weights, shape.EDGE_WEIGHTS_SQL),
    (shape.inbound_weight_sum, shape.INBOUND_WEIGHT_SUM_SQL),
    (shape.min_in_neighbor, shape.MIN_IN_NEIGHBOR_SQL),
    (shape.canonical_edges, shape.CANONICAL_EDGES_SQL),
    (shape.reciprocal_links, shape.RECIPROCAL_LINKS_SQL),
    (triangles.triangle_count, triangles.TRIANGLE_COUNT_SQL),
    (triangles.triangle_total, triangles.TRIANGLE_TOTAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, job, sql):
    df = job(spark, small)
    con = duck(small, ["edge_lines"])
    assert rows(df) == duck_rows(con, sql, df.columns)
