"""Properties that hold whatever the data or the partitioning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from telemetra.operators import metrics
from telemetra.plans import jobs


@pytest.fixture(scope="module")
def events(spark, data_dir):
    return jobs.enriched_events(spark, os.path.join(data_dir, "sf0.01")).cache()


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_group_counts_add_up(events):
    total = events.count()
    assert metrics.status_breakdown(events).agg(F.sum("count")).first()[0] == total
    assert metrics.hourly_metrics(events).agg(F.sum("events")).first()[0] == total
    perf = metrics.vehicle_performance(events)
    assert perf.agg(F.sum("total_updates")).first()[0] == total
    assert perf.filter(F.col("delayed_updates") + F.col("on_time_updates") != F.col("total_updates")).count() == 0
