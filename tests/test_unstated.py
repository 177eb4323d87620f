"""Results that plain SQL cannot state, checked by brute force, bounds or round trips."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from telemetra.plans import jobs
from telemetra.schema import PUBLISHED_FIELDS


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def medium(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approximate_distinct_counts_within_bounds(spark, medium):
    exact = jobs.fleet_summary(spark, medium).first().asDict()
    approx = jobs.approx_fleet_summary(spark, medium).first().asDict()
    for key, value in exact.items():
        if key.startswith("unique_"):
            assert abs(approx[key] - value) <= 0.15 * value, key
        elif value is None:
            assert approx[key] is None
        else:
            assert approx[key] == pytest.approx(value, rel=1e-12), key


def _rank_ok(values, median):
    """The median is a value of the group whose ranks come within n/10000 of ceil(n/2)."""
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == median]
    if not ranks:
        return False
    target = math.ceil(n / 2)
    distance = 0 if ranks[0] <= target <= ranks[-1] else min(abs(ranks[0] - target), abs(ranks[-1] - target))
    return distance <= n / 10000


@pytest.mark.parametrize("name", ["delay_metrics", "batch_delay_metrics"])
def test_approximate_medians_within_rank_error(spark, medium, name):
    got = getattr(jobs, name)(spark, medium).collect()
    events = (jobs.batched_events(spark, medium) if name.startswith("batch") else jobs.enriched_events(spark, medium))
    keys = ["batch_id", "delay_flag"] if name.startswith("batch") else ["delay_flag"]
    groups = events.groupBy(*keys).agg(
        F.collect_list(F.round("speed", 2)).alias("speeds"), F.collect_list("eta_minutes").alias("etas")
    ).collect()
    by_key = {tuple(g[k] for k in keys): g for g in groups}
    for row in got:
        g = by_key[tuple(row[k] for k in keys)]
        assert _rank_ok(g["speeds"], row["median_speed"])
        assert _rank_ok(g["etas"], row["median_eta"])


def test_whole_table_report_equals_sections(spark, small):
    report = jobs.metrics_report(spark, small).first()
    assert report["summary"].asDict() == jobs.fleet_summary(spark, small).first().asDict()
    assert report["spatial_metrics"].asDict() == jobs.spatial_metrics(spark, small).first().asDict()
    assert report["safety_metrics"].asDict() == jobs.safety_metrics(spark, small).first().asDict()
    assert [r.asDict() for r in report["status_breakdown"]] == [
        r.asDict() for r in jobs.status_breakdown(spark, small).collect()]
    assert [r.asDict() for r in report["vehicle_performance"]] == [
        r.asDict() for r in jobs.vehicle_performance(spark, small).collect()]
    assert [r.asDict() for r in report["status_transitions"]] == [
        r.asDict() for r in jobs.status_transitions(spark, small).collect()]
    assert [r.asDict() for r in report["time_based_metrics"]] == [
        r.asDict() for r in jobs.hourly_metrics(spark, small).collect()]
    assert len(report["delay_metrics"]) == 2


def test_batch_reports_equal_batch_sections(spark, small):
    docs = {r["batch_id"]: json.loads(r["report"]) for r in jobs.batch_metrics_reports(spark, small).collect()}
    summaries = {r["batch_id"]: r.asDict() for r in jobs.batch_summaries(spark, small).collect()}
    assert set(docs) == set(summaries)
    transitions = jobs.batch_status_transitions(spark, small).groupBy("batch_id").agg(
        F.sum("transition_count").alias("n")).collect()
    pairs = {r["batch_id"]: r["n"] for r in transitions}
    for batch_id, doc in docs.items():
        assert doc["summary"]["total_events"] == summaries[batch_id]["total_events"]
        assert doc["safety_metrics"]["speeding_events"] == summaries[batch_id]["speeding_events"]
        assert sum(t["transition_count"] for t in doc["status_transitions"]) == pairs.get(batch_id, 0)
        assert sum(s["count"] for s in doc["status_breakdown"]) == doc["summary"]["total_events"]


def test_published_messages_round_trip(spark, small):
    published = jobs.publish_enriched_events(spark, small)
    enriched = jobs.enriched_events(spark, small)
    assert published.count() == enriched.count()
    schema = "vehicle_id string, delivery_id string, driver_name string, latitude double, longitude double, " \
             "speed double, status string, timestamp string, delay_flag boolean, eta_minutes double, data_type string"
    back = published.select("msg_partition", "msg_offset", F.from_json("value", schema).alias("j")).select(
        "msg_partition", "msg_offset", "j.*")
    diff = back.exceptAll(enriched.select("msg_partition", "msg_offset", *PUBLISHED_FIELDS))
    assert diff.count() == 0


def test_fan_out_delivers_every_event(spark, small):
    counts = jobs.fleet_stream_fan_out(spark, small).collect()
    events = jobs.enriched_events(spark, small).count()
    by_sink = {}
    for r in counts:
        by_sink[r["sink"]] = by_sink.get(r["sink"], 0) + r["rows"]
    assert by_sink["history"] == events and by_sink["topic"] == events
    assert by_sink["reports"] >= 1
