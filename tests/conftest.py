import os
import sys
import tempfile
from datetime import datetime

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
# Spark's Python workers import the library too
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001 / sf0.01 / sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    ckpt = tempfile.mkdtemp(prefix="linkloom-test-", dir="/tmp")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("linkloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


# made-up tables: two crawls, of which web_b repeats two pages of web_a under other ids
LINES = [
    (1, "web_a", "web_a/0", 1, "# made up"),
    (2, "web_a", "web_a/0", 2, "1\t2"),
    (3, "web_a", "web_a/0", 3, "1 2"),
    (4, "web_a", "web_a/0", 4, "2 3"),
    (5, "web_a", "web_a/0", 5, "3 1"),
    (6, "web_a", "web_a/0", 6, "3 9"),
    (7, "web_a", "web_a/0", 7, "x1 2"),
    (8, "web_b", "web_b/0", 1, "11 12"),
    (9, "web_b", "web_b/0", 2, "12 12"),
]
NODES = [
    (1, "web_a", "http://a.org/", "a.org", 1),
    (2, "web_a", "http://b.org/x", "B.org", 1),
    (3, "web_a", None, "b.org", 9),
    (4, "web_a", "http://b.org/x", "b.org", None),
    (11, "web_b", "HTTP://a.org/", "a.org", 1),
    (12, "web_b", "http://c.org/", "c.org", 5),
]
EVENTS = [
    (1, 6, 7, "web_a", 2, 1, "add", 2.0),
    (1, 6, 8, "web_a", 2, 1, "add", 2.0),
    (2, 7, 7, "web_a", 2, 3, " REMOVE", None),
    (3, 8, 8, "web_a", 1, 2, "reweight", 0.5),
    (4, 8, 8, "web_a", 1, None, "add", 1.0),
]
LABELS = [(1, "trusted", 1, "r1"), (2, "Spam", 1, "r1"), (2, " trusted", 2, "r2"), (9, "spam", 1, None), (1, None, 3, "r1")]


@pytest.fixture(scope="session")
def web(spark, tmp_path_factory):
    """Folder of the tables above; times are days of January 2024, the snapshot is day 5."""
    base = tmp_path_factory.mktemp("web")
    day = lambda n: n and datetime(2024, 1, n)
    tables = {
        "edge_lines": (LINES, "line_id long, dataset string, file string, line_no int, line string"),
        "web_nodes": (
            [(i, d, u, h, day(t), "en") for i, d, u, h, t in NODES],
            "node_id long, dataset string, url string, host string, first_seen timestamp_ntz, lang string",
        ),
        "link_events": (
            [(i, day(t), day(a), *rest) for i, t, a, *rest in EVENTS],
            "event_id long, event_time timestamp_ntz, arrived_at timestamp_ntz, dataset string, src long, dst long, op string, weight double",
        ),
        "seed_labels": (
            [(i, x, day(t), r) for i, x, t, r in LABELS],
            "node_id long, label string, labeled_at timestamp_ntz, reviewer string",
        ),
        "datasets": (
            [(d, "web", True, day(5), "made up") for d in ("web_a", "web_b")],
            "dataset string, kind string, directed boolean, snapshot_at timestamp_ntz, description string",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return str(base)
