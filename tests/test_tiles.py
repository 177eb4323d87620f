"""Map tiles against counts of the events in each tile."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest

from telemetra.plans import jobs


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_tiles_at_every_zoom(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    tiles = defaultdict(list)
    for r in jobs.enriched_events(spark, folder).collect():
        if abs(r.latitude) <= 85.05 and -180 <= r.longitude < 180:
            for zoom in range(8, 17):
                x = math.floor((r.longitude + 180) / 360 * 2**zoom)
                y = math.floor((1 - math.asinh(math.tan(math.radians(r.latitude))) / math.pi) / 2 * 2**zoom)
                tiles[zoom, x, y].append(r)
    expected = {}
    for tile, events in tiles.items():
        statuses = Counter(r.status for r in events if r.status is not None)
        top = min(statuses.items(), key=lambda s: (-s[1], s[0]), default=(None,))[0]
        vehicles = {r.vehicle_id for r in events} - {None}
        expected[tile] = (len(events), len(vehicles), pytest.approx(sum(r.speed for r in events) / len(events)), sum(r.delay_flag for r in events), top)
    assert {tuple(r[:3]): tuple(r[3:]) for r in jobs.map_tiles(spark, folder).collect()} == expected
