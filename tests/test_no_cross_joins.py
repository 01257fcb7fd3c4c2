"""No job plans a cartesian product or a nested-loop join, and no job runs Python per row."""

import inspect

import pytest

from barflow import jobs

from conftest import tables_dir

JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
)


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_pairwise_join(spark, name):
    df = getattr(jobs, name)(spark, tables_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
