"""Plan properties that matter at scale."""

from __future__ import annotations

import os

import pytest

from telemetra.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "vehicle_performance", "status_transitions", "batch_summaries", "history_duplicate_rows",
    "speed_histogram", "parse_dashboard_messages", "delivery_status_latest", "late_arrivals",
])
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_json_is_parsed_once(spark, data_dir):
    df = jobs.vehicle_performance(spark, os.path.join(data_dir, "sf0.001"))
    assert _plan(df).count("from_json") == 1


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.history_hourly_metrics(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "inserted_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_batch_range_join_uses_equality_keys(spark, data_dir):
    df = jobs.batch_hourly_metrics(spark, os.path.join(data_dir, "sf0.001"))
    df.collect()
    plan = _plan(df)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_only_needed_columns_are_shuffled(spark, data_dir):
    plan = _plan(jobs.hourly_metrics(spark, os.path.join(data_dir, "sf0.001")))
    keys = [line for line in plan.splitlines() if "HashAggregate(keys=" in line]
    assert keys and not any("driver_name" in line for line in keys)
