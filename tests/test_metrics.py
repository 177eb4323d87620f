"""Enrichment and report sections on the golden events."""

from __future__ import annotations

import pytest

from telemetra.operators import metrics
from telemetra.operators.enrich import enrich_events
from telemetra.operators.parse import parse_gps_messages
from tests.golden import KEPT, golden_messages


@pytest.fixture(scope="module")
def events(spark):
    return enrich_events(parse_gps_messages(golden_messages(spark))).cache()


def test_cleaning_keeps_usable_rows(events):
    rows = {r["msg_offset"]: r for r in events.collect()}
    assert sorted(rows) == KEPT
    assert [rows[i]["delay_flag"] for i in KEPT] == [False, True, False, True, False, False, False, False]
    assert [rows[i]["eta_minutes"] for i in KEPT] == [30.0, 150.0, 100.0, None, 18.75, 15.0, 12.5, 60.0]
    assert rows[2]["delay_label"] == "Delayed" and rows[3]["delay_label"] == "On Schedule"
    assert {r["data_type"] for r in rows.values()} == {"gps_update"}


def test_fleet_summary(events):
    r = metrics.fleet_summary(events).first()
    assert r["total_events"] == 8
    assert (r["average_speed"], r["min_speed"], r["max_speed"]) == (50.0, 0.0, 120.0)
    assert round(r["speed_stddev"], 4) == 45.1189
    assert (r["unique_statuses"], r["unique_vehicles"], r["unique_deliveries"], r["unique_drivers"]) == (4, 3, 4, 4)
    assert round(r["avg_eta_minutes"], 4) == 55.1786
    assert (r["min_eta_minutes"], r["max_eta_minutes"]) == (12.5, 150.0)


def test_fleet_summary_empty_input(events):
    r = metrics.fleet_summary(events.limit(0)).collect()
    assert len(r) == 1
    assert r[0]["total_events"] == 0 and r[0]["unique_vehicles"] == 0 and r[0]["average_speed"] is None


def test_status_breakdown(events):
    got = [(r["status"], r["count"], r["avg_speed"], r["avg_eta"]) for r in metrics.status_breakdown(events).collect()]
    assert got == [
        ("in_transit", 5, 75.0, 27.25), ("arriving", 1, 15.0, 100.0),
        ("delayed", 1, 10.0, 150.0), ("delivered", 1, 0.0, None),
    ]


@pytest.mark.parametrize("exact", [False, True])
def test_delay_metrics(events, exact):
    got = {r["delay_flag"]: tuple(r)[1:] for r in metrics.delay_metrics(events, exact=exact).collect()}
    assert got == {False: (6, 65.0, 39.38, 50.0, 18.75), True: (2, 5.0, 150.0, 0.0, 150.0)}


def test_lower_median_is_not_interpolated(spark):
    df = spark.createDataFrame([(True, float(v), float(v)) for v in (1, 2, 3, 4)], "delay_flag boolean, speed double, eta_minutes double")
    for exact in (False, True):
        r = metrics.delay_metrics(df, exact=exact).first()
        assert (r["median_speed"], r["median_eta"]) == (2.0, 2.0)


def test_vehicle_performance(events):
    got = [(r["vehicle_id"], r["driver_name"], r["total_updates"], r["avg_speed"], r["delayed_updates"],
            r["on_time_updates"], r["delay_percentage"]) for r in metrics.vehicle_performance(events).collect()]
    assert got == [
        ("V1", "Ada", 4, 18.75, 2, 2, 50.0), ("V2", "Bola", 2, 90.0, 0, 2, 0.0),
        ("V2", "Chi", 1, 120.0, 0, 1, 0.0), ("V3", "Dayo", 1, 25.0, 0, 1, 0.0),
    ]


def test_rounded_mean_ties_round_up(spark):
    df = spark.createDataFrame([("V", "A", 68.88, False, None, 1.0, 1.0), ("V", "A", 14.27, True, None, 1.0, 1.0)],
                               "vehicle_id string, driver_name string, speed double, delay_flag boolean, "
                               "eta_minutes double, latitude double, longitude double")
    assert metrics.vehicle_performance(df).first()["avg_speed"] == 41.58


def test_spatial_metrics(events):
    r = metrics.spatial_metrics(events).first()
    assert tuple(r) == (6.555, 3.35, 0.18, 0.22, 0.0621, 0.0717)


def test_hourly_metrics(events):
    got = [tuple(r) for r in metrics.hourly_metrics(events).collect()]
    assert got == [(7, 1, 25.0, 0), (8, 5, 51.0, 1), (9, 2, 60.0, 1)]


def test_safety_metrics(events):
    assert tuple(metrics.safety_metrics(events).first()) == (2, 1, 50.0, 120.0, 1)


def test_safety_metrics_empty(events):
    assert tuple(metrics.safety_metrics(events.limit(0)).first()) == (0, 0, None, None, 0)


def test_grouped_sections_add_up(events):
    by = events.withColumn("batch_id", (events["msg_offset"] % 2).cast("long"))
    per_batch = metrics.batch_summaries(by).collect()
    assert sum(r["total_events"] for r in per_batch) == 8
    counts = metrics.status_breakdown(by, ["batch_id"]).groupBy("batch_id").sum("count").collect()
    assert {r["batch_id"]: r["sum(count)"] for r in counts} == {r["batch_id"]: r["total_events"] for r in per_batch}


def test_event_time_parts(events):
    r = metrics.event_time_parts(events).filter("msg_offset = 1").first()
    assert (r["hour_of_day"], r["day_of_week"], r["date"]) == (8, 2, "2024-01-01")


def test_enriched_schema(events):
    assert [(f.name, f.dataType.simpleString()) for f in events.schema.fields] == [
        ("msg_partition", "int"), ("msg_offset", "bigint"), ("msg_time", "timestamp"), ("vehicle_id", "string"),
        ("delivery_id", "string"), ("driver_name", "string"), ("latitude", "double"), ("longitude", "double"),
        ("speed", "double"), ("status", "string"), ("timestamp", "string"), ("event_time", "timestamp"),
        ("delay_flag", "boolean"), ("delay_label", "string"), ("eta_minutes", "double"), ("data_type", "string"),
    ]
