"""Jobs over large tables are cut into more tasks than Spark's own number of shuffle partitions."""

import pytest

from linkloom.plans import crawl
from linkloom.sources import tables


@pytest.mark.parametrize(
    "job, read", [(crawl.host_link_graph, ["edge_lines"])]
)
def test_tasks_grow_in_number_with_the_input(spark, web, monkeypatch, job, read):
    expected = job(spark, web)
    monkeypatch.setattr(tables, "TASK_BYTES", 100)
    tasks = tables.task_count(spark, web, *read)
    assert tasks > 8
    found = job(spark, web)
    assert f", {tasks})" in found._jdf.queryExecution().executedPlan().toString()
    assert expected.count() and sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
