"""Events won back from dropped messages, against a plain search for their neighbours."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

import pytest

from telemetra.operators.enrich import enrich_events
from telemetra.operators.parse import parse_gps_messages
from telemetra.operators.recover import dropped_messages, read_again, recover_events
from telemetra.plans import jobs

MESSAGES = "msg_partition int, msg_offset bigint, msg_time timestamp, value binary"


def recovered(spark, payloads, **options):
    """Result by offset for made-up payloads, each sent twice."""
    rows = [(0, i, datetime(2025, 1, 1), bytearray(p.encode())) for i, p in enumerate(payloads)] * 2
    messages = spark.createDataFrame(rows, MESSAGES)
    events = enrich_events(parse_gps_messages(messages)).distinct()
    return {r.msg_offset: r for r in recover_events(messages, events, **options).collect()}


def payload(minute, delivery="D", **fields):
    time = (datetime(2025, 1, 1) + timedelta(minutes=minute)).isoformat()
    return json.dumps({"delivery_id": delivery, "timestamp": time, "speed": 10, "latitude": minute, "longitude": -minute, **fields})


@pytest.mark.parametrize("slice_seconds", [60, 900])
def test_damaged_payloads_and_missing_positions(spark, slice_seconds):
    good = payload(0), payload(100)
    found = recovered(spark, [
        *good,
        f" [{payload(5)}] ", f"[{payload(5)}, {payload(6)}]", "[]", "{}", "", payload(5)[:-3],
        payload(7, latitude="7.5"), payload(7, speed="30"), payload(7, speed=-1), payload(7, speed=None),
        payload(25, latitude=None), payload(50, latitude=None, longitude=None), payload(0, longitude=None),
        payload(100, latitude=None), payload(-1, latitude=None), payload(50, "other", latitude=None), payload(50, None, latitude=None),
        payload(50, latitude=None, timestamp="soon"),
    ], slice_seconds=slice_seconds)
    places = {i: (r.latitude, r.longitude, r.interpolated) for i, r in found.items()}
    assert places == {
        2: (5, -5, False), 8: (7.5, -7, False), 9: (7, -7, False),
        12: (25, -25, True), 13: (50, -50, True), 14: (0, 0, True),
    }
    assert (found[9].delay_flag, found[9].eta_minutes, found[12].delay_flag) == (False, 50.0, True)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_positions_equal_a_plain_search(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    events = jobs.enriched_events(spark, folder).collect()
    trips = {}
    for e in events:
        if e.delivery_id is not None and e.event_time is not None:
            trips.setdefault(e.delivery_id, []).append(e)
    order = lambda e: (e.event_time, e.msg_partition, e.msg_offset)
    expected = {}
    for m in read_again(dropped_messages(jobs.raw_messages(spark, folder))).collect():
        place, filled = [m.latitude, m.longitude], None in (m.latitude, m.longitude)
        if filled and m.event_time is not None:
            before = [e for e in trips.get(m.delivery_id, []) if e.event_time <= m.event_time]
            after = [e for e in trips.get(m.delivery_id, []) if e.event_time > m.event_time]
            if before and after:
                a, b = max(before, key=order), min(after, key=order)
                share = (m.event_time - a.event_time) / (b.event_time - a.event_time)
                line = [a.latitude + (b.latitude - a.latitude) * share, a.longitude + (b.longitude - a.longitude) * share]
                place = [p if p is not None else q for p, q in zip(place, line)]
        if None not in place and m.speed is not None and m.speed >= 0:
            expected[m.msg_partition, m.msg_offset] = (*place, filled)
    rows = jobs.recover_dropped_events(spark, folder).collect()
    found = {(r.msg_partition, r.msg_offset): (r.latitude, r.longitude, r.interpolated) for r in rows}
    assert len(rows) == len(found) and found.keys() == expected.keys() and len(found) > 0
    assert not found.keys() & {(e.msg_partition, e.msg_offset) for e in events}
    for key, (latitude, longitude, filled) in expected.items():
        assert found[key] == (pytest.approx(latitude, abs=1e-9), pytest.approx(longitude, abs=1e-9), filled)
