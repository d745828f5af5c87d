"""Cleaning rules on odd values, and jobs that publish tables."""

import subprocess
import sys
import zipfile
from pathlib import Path

import linkloom
from linkloom.functions.text import url_key
from linkloom.plans import components, triangles
from linkloom.sources.edge_list import classify_lines


def test_odd_edge_lines(spark):
    lines = {
        "1 2": ("valid", None),
        " \t+07\t-2 0.5\r": ("valid", None),
        "1 2 x\ny": ("valid", None),
        "9223372036854775807 -9223372036854775808": ("valid", None),
        "9223372036854775808 1": ("rejected", "out_of_range"),
        "1 2\n": ("rejected", "bad_number"),
        "1 2\u0085": ("rejected", "bad_number"),
        "1 ２": ("rejected", "bad_number"),
        "1,2": ("rejected", "too_few_fields"),
        "": ("skipped", None),
        " \t\r": ("skipped", None),
        " # 1 2": ("skipped", None),
    }
    got = classify_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert {r.line: (r.status, r.reason) for r in got} == lines
    assert [(r.src, r.dst) for r in got][:2] == [(1, 2), (7, -2)]


def test_url_key_keeps_line_breaks(spark):
    urls = spark.createDataFrame([("HTTP://A.b/X\nY ",), (" no-scheme\nX",)], "url string")
    assert [r[0] for r in urls.select(url_key("url")).collect()] == ["http://a.b/X\nY", "no-scheme\nX"]


def test_id_ranges_are_exact(spark):
    ids = spark.createDataFrame([(9007199254740993,), (-1,), (-10,), (-11,), (9,)], "a bigint")
    assert [r[0] for r in ids.select(triangles._range_of("a", 10)).collect()] == [900719925474099, -1, -1, -2, 0]


def test_published_tables_hold_every_row_once(spark, small, tmp_path):
    out = str(tmp_path / "components")
    first = sorted(map(tuple, components.connected_components(spark, small, out=out).collect()))
    components.connected_components(spark, small, out=out)
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == first
    assert sorted(map(tuple, components.connected_components(spark, small).collect())) == first


def test_code_version_is_the_same_in_an_archive(tmp_path):
    root = Path(linkloom.__file__).parent
    archive = tmp_path / "library.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for p in root.rglob("*.py"):
            z.write(p, p.relative_to(root.parent))
    code = "import linkloom.session as s; print(s.CODE_VERSION)"
    run = lambda path: subprocess.run([sys.executable, "-c", code], env={"PYTHONPATH": str(path)}, cwd=tmp_path, capture_output=True, text=True).stdout
    assert run(archive) == run(root.parent) != ""
