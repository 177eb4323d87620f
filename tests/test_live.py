"""Live-view metrics over the enriched topic."""

from __future__ import annotations

import json

import pytest

from telemetra.operators import live
from telemetra.operators.parse import parse_dashboard_messages, parse_gps_messages
from tests.golden import messages


def test_top_status_tie_goes_to_first_code_point(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("b", 1.0), ("a", 1.0), (None, 1.0), (None, 1.0), (None, 1.0)],
                               "status string, speed double")
    assert tuple(live.top_status(df).first()) == ("a", 2)


def test_speed_histogram_constant_speed(spark):
    df = spark.createDataFrame([(30.0,), (30.0,), (30.0,)], "speed double")
    assert [tuple(r) for r in live.speed_histogram(df).collect()] == [(1, 30.0, 30.0, 3, 30.0)]


def test_stored_live_metrics_equal_the_operators_over_the_snapshot(spark, data_dir):
    from telemetra.plans import jobs
    from telemetra.streaming.jobs import LIVE_METRICS

    folder = f"{data_dir}/sf0.001"
    stored = jobs.live_snapshot_metrics(spark, folder).collect()
    live = jobs.live_snapshot(spark, folder).persist()
    for name, metric in LIVE_METRICS.items():
        if name != "live_kpis":
            expected = metric(live)
            found = [tuple(r[c] for c in expected.columns) for r in stored if r.metric == name]
            assert sorted(map(str, found)) == sorted(str(tuple(r)) for r in expected.collect()), name
    assert {r.metric for r in stored} == set(LIVE_METRICS) - {"live_kpis"}
    live.unpersist()
