"""Trips, arrival estimates and predictions, message audits and merged histories against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
from collections import Counter, defaultdict

import pytest

from telemetra.operators import arrival, trips
from telemetra.plans import jobs
from telemetra.schema import WIRE_FIELDS

EVENT = ("msg_partition int, msg_offset long, delivery_id string, event_time timestamp, status string, latitude double, "
         "longitude double, delay_flag boolean, eta_minutes double")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def enriched(spark, folder):
    """Enriched events by delivery, in path order."""
    deliveries = defaultdict(list)
    for r in jobs.enriched_events(spark, folder).collect():
        if r.delivery_id is not None and r.event_time is not None:
            deliveries[r.delivery_id].append(r)
    for events in deliveries.values():
        events.sort(key=lambda r: (r.event_time, r.msg_partition, r.msg_offset))
    return deliveries


def kilometres(a, b) -> float:
    """Great-circle distance from the angle between two unit vectors."""
    vector = lambda r: (math.cos(math.radians(r.latitude)) * math.cos(math.radians(r.longitude)),
                        math.cos(math.radians(r.latitude)) * math.sin(math.radians(r.longitude)), math.sin(math.radians(r.latitude)))
    u, v = vector(a), vector(b)
    cross = (u[1] * v[2] - u[2] * v[1], u[2] * v[0] - u[0] * v[2], u[0] * v[1] - u[1] * v[0])
    return 6371.0 * math.atan2(math.hypot(*cross), sum(x * y for x, y in zip(u, v, strict=True)))


def arrival_of(events):
    return min((r.event_time for r in events if r.status == "delivered"), default=None)


def expected_trips(deliveries) -> dict:
    return {
        name: (
            len(events), events[0].event_time, events[-1].event_time,
            pytest.approx((events[-1].event_time - events[0].event_time).total_seconds() / 60),
            pytest.approx(sum(map(kilometres, events, events[1:])), rel=1e-6, abs=1e-4),
            sum(r.delay_flag for r in events), arrival_of(events),
        )
        for name, events in deliveries.items() if all(abs(r.latitude) <= 90 for r in events)
    }


def test_trips(spark, folder, enriched):
    found = {r.delivery_id: tuple(r[1:]) for r in jobs.delivery_trips(spark, folder).collect()}
    expected = expected_trips(enriched)
    assert set(found) == set(enriched)
    assert {name: found[name] for name in expected} == expected


def test_one_delivery_with_a_tenth_of_all_events(spark):
    pick = random.Random(2)
    start = dt.datetime(2024, 5, 1)
    rows = [
        (pick.randrange(3), i, "long" if pick.random() < 0.1 else f"d{pick.randrange(300)}", start + dt.timedelta(seconds=pick.randrange(90_000)),
         pick.choice(["in_transit", "delivered"]), pick.uniform(-90, 90), pick.uniform(-180, 180), pick.random() < 0.5, None)
        for i in range(4000)
    ]
    deliveries = defaultdict(list)
    frame = spark.createDataFrame(rows, EVENT)
    for r in frame.collect():
        deliveries[r.delivery_id].append(r)
    for events in deliveries.values():
        events.sort(key=lambda r: (r.event_time, r.msg_partition, r.msg_offset))
    found = {r.delivery_id: tuple(r[1:]) for r in trips.delivery_trips(frame.repartition(7), slice_seconds=600).collect()}
    assert found == expected_trips(deliveries)


def expected_episodes(deliveries) -> dict:
    expected = {}
    for name, events in deliveries.items():
        arrived = arrival_of(events)
        under_way = [r for r in events if arrived is None or r.event_time < arrived]
        runs = [(delayed, list(run)) for delayed, run in itertools.groupby(under_way, key=lambda r: r.delay_flag)]
        for place, (delayed, run) in enumerate(runs):
            if delayed:
                end = runs[place + 1][1][0].event_time if place + 1 < len(runs) else arrived or run[-1].event_time
                mean = lambda column: pytest.approx(math.fsum(r[column] for r in run) / len(run))
                expected[run[0].msg_partition, run[0].msg_offset] = (
                    name, run[0].vehicle_id, run[0].event_time, end, pytest.approx((end - run[0].event_time).total_seconds() / 60),
                    len(run), mean("latitude"), mean("longitude"),
                )
    return expected


def test_delay_episodes(spark, folder, enriched):
    found = {tuple(r[:2]): tuple(r[2:]) for r in jobs.delay_episodes(spark, folder).collect()}
    assert found == expected_episodes(enriched)


def test_delays_across_many_slices(spark, folder):
    # One delivery without an arrival takes over most events, and slices of a minute cut its delays.
    F = trips.F
    events = jobs.enriched_events(spark, folder).withColumns({
        "delivery_id": F.when(F.col("msg_offset") % 4 > 0, "long").otherwise(F.col("delivery_id")),
        "status": F.lit("in_transit"), "delay_flag": F.col("speed") < 60,
    })
    deliveries = defaultdict(list)
    for r in trips.trip_events(events).collect():
        deliveries[r.delivery_id].append(r)
    for rows in deliveries.values():
        rows.sort(key=lambda r: (r.event_time, r.msg_partition, r.msg_offset))
    found = {tuple(r[:2]): tuple(r[2:]) for r in trips.delay_episodes(events, slice_seconds=60).collect()}
    assert found == expected_episodes(deliveries)


def test_eta_accuracy(spark, folder, enriched):
    estimates = defaultdict(list)
    for events in enriched.values():
        arrived = arrival_of(events)
        for r in events:
            if arrived and r.event_time < arrived and r.eta_minutes is not None:
                estimates[r.status].append((r.eta_minutes, (arrived - r.event_time).total_seconds() / 60))
    expected = {}
    for status, pairs in estimates.items():
        n, off = len(pairs), sorted(abs(eta - actual) for eta, actual in pairs)
        eta, actual = (math.fsum(x) / n for x in zip(*pairs, strict=True))
        expected[status] = tuple(pytest.approx(x) for x in (n, eta, actual, eta - actual, math.fsum(off) / n, off[(n + 1) // 2 - 1]))
    assert {r.status: tuple(r[1:]) for r in jobs.eta_accuracy(spark, folder).collect()} == expected


def test_exact_medians_of_large_groups(spark):
    pick = random.Random(4)
    rows = [(pick.choice(["a", None]), float(pick.choice([pick.randrange(10), pick.gauss(5, 3)]))) for _ in range(60_000)] + [("one", 1.0), ("none", None)]
    groups = defaultdict(list)
    for group, value in rows:
        if value is not None:
            groups[group].append(value)
    found = trips.exact_lower_medians(spark.createDataFrame(rows, "status string, error double").repartition(5), "status", "error")
    assert {r.status: r.median for r in found.collect()} == {g: sorted(v)[(len(v) + 1) // 2 - 1] for g, v in groups.items()}


def test_a_stored_model_is_not_trained_again(spark, scratch):
    start = dt.datetime(2024, 5, 1)
    rows = [(0, 10 * d + i, f"d{d}", start + dt.timedelta(minutes=i), "delivered" if i == 9 else "in_transit", 1.0, 1.0, False, None)
            for d in range(20) for i in range(10)]
    events = spark.createDataFrame(rows, EVENT)
    first = arrival.kept_arrival_model(spark, events, f"{scratch}/model").collect()
    assert first and arrival.kept_arrival_model(spark, events.limit(0), f"{scratch}/model").collect() == first
    # Later events change nothing about an earlier one's prediction.
    model = spark.read.parquet(f"{scratch}/model")
    predict = lambda frame: {(r.delivery_id, r.event_time): r.predicted_minutes for r in arrival.predict_arrivals(frame, model).collect()}
    early = predict(events.filter("msg_offset % 10 < 5"))
    assert early == {key: value for key, value in predict(events).items() if key in early} and len(early) == 100
    untrained = arrival.train_arrival_model(events.limit(0))
    assert {r.predicted_minutes for r in arrival.predict_arrivals(events, untrained).collect()} == {0.0}


def test_batch_message_audit(spark, folder):
    parsed = {(r.msg_partition, r.msg_offset): r for r in jobs.parse_gps_messages(spark, folder).collect()}
    spans = {(r.batch_id, r.msg_partition): r for r in spark.read.parquet(f"{folder}/batch_offsets.parquet").collect()}
    missing = lambda x: x is None or math.isnan(x)
    expected = {batch: Counter() for batch, _ in spans}
    for (batch, partition), span in spans.items():
        counts = expected[batch]
        counts["expected"] += max(span.end_offset - span.start_offset, 0)
        for offset in range(span.start_offset, span.end_offset):
            r = parsed.get((partition, offset))
            if r is None:
                counts["missing"] += 1
            elif all(r[c] is None for c in WIRE_FIELDS):
                counts["unreadable"] += 1
            elif missing(r.latitude) or missing(r.longitude):
                counts["no_position"] += 1
            else:
                counts["bad_speed" if missing(r.speed) or r.speed < 0 else "kept"] += 1
    rows = jobs.batch_message_audit(spark, folder).collect()
    assert len(rows) == len(expected)
    for r in rows:
        assert r.messages == r.unreadable + r.no_position + r.bad_speed + r.kept == r.expected - r.missing
        assert {c: r[c] for c in r.asDict() if c not in ("batch_id", "messages")} == {
            c: expected[r.batch_id][c] for c in ("expected", "missing", "unreadable", "no_position", "bad_speed", "kept")}


def test_rebuilt_history_counts_every_source_row(spark, folder):
    sources = [jobs.tracking(spark, folder), jobs.enriched_events(spark, folder), jobs.live_messages(spark, folder)]
    expected = Counter()
    for source in sources:
        for r in source.select(*WIRE_FIELDS).collect():
            values = [None if isinstance(v, float) and (math.isnan(v) or c == "speed" and v < 0) else v for c, v in zip(WIRE_FIELDS, r, strict=True)]
            expected[tuple(values)] += any(v is not None for v in values)
    rows = jobs.rebuild_tracking_history(spark, folder).collect()
    assert {tuple(r[c] for c in WIRE_FIELDS): r.copies for r in rows} == +expected
    assert all(r.delay_flag == (r.speed is not None and r.speed < 15) and (r.eta_minutes is None) == (not r.speed) for r in rows)


def test_median_does_not_gather_a_group_in_one_task(spark):
    # Even the bounds of many groups, which Spark would not broadcast by itself, must not make it join by group.
    rows = spark.range(1000).selectExpr("CAST(id % 2 AS STRING) AS status", "CAST(id AS DOUBLE) AS error")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        medians = trips.exact_lower_medians(rows, "status", "error")
        plan = medians._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(tuple(row) for row in medians.collect()) == [("0", 498.0), ("1", 499.0)]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
