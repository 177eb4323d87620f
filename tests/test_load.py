"""Deliveries and vehicles on the road against a count at every moment."""

from __future__ import annotations

import os

import pytest

from telemetra.operators.load import fleet_load
from telemetra.plans import jobs


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_load_at_every_moment(spark, data_dir, name):
    events = jobs.enriched_events(spark, os.path.join(data_dir, name), "vehicle_id", "delivery_id", "event_time")
    tours = {}
    for r in events.collect():
        if None not in (r.vehicle_id, r.delivery_id, r.event_time):
            start, end = tours.get((r.vehicle_id, r.delivery_id), (r.event_time, r.event_time))
            tours[r.vehicle_id, r.delivery_id] = min(start, r.event_time), max(end, r.event_time)
    tours = {key: span for key, span in tours.items() if span[0] < span[1]}
    times = sorted({time for span in tours.values() for time in span})
    expected = []
    for start, end in zip(times, times[1:]):
        running = [key for key, span in tours.items() if span[0] <= start < span[1]]
        expected.append((start, end, len({d for _, d in running}), len({v for v, _ in running})))
    assert sorted(map(tuple, fleet_load(events, slice_seconds=600).collect())) == expected
    assert fleet_load(events.limit(0)).count() == 0
