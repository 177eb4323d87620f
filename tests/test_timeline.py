"""The live view's past against a replay of one batch after another."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid
from collections import Counter

import pytest

from telemetra.operators import timeline
from telemetra.plans import jobs


def replayed(messages, n: int) -> dict:
    """Headline numbers per batch, from the whole view at each of them."""
    expected, view = {}, []
    for batch in sorted({r.batch_id for r in messages}):
        view += [r for r in messages if r.batch_id == batch]
        view = sorted(view, key=lambda r: (r.msg_time, r.msg_partition, r.msg_offset))[-n:]
        live = [r for r in view if r.speed is not None]
        statuses = Counter(r.status for r in live if r.status is not None)
        top = min(statuses.items(), key=lambda item: (-item[1], item[0]), default=(None, None))
        delays = sum(r.delay_flag is True for r in live)
        expected[batch] = (
            len(live), pytest.approx(sum(r.speed for r in live) / len(live) if live else 0, abs=0.0051), len({r.vehicle_id for r in live} - {None}),
            delays, pytest.approx(100 * delays / len(live), abs=0.051) if any(r.delay_flag is not None for r in live) else None, *top,
        )
    return expected


def figures(frame) -> dict:
    return {r.batch_id: tuple(r[2:]) for r in frame.collect()}


def test_small_views_over_many_slices(spark, scratch):
    pick = random.Random(9)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(900):
        # Made-up messages; many arrive in a later batch than their time suggests, and one batch holds a third.
        batch = 40 if pick.random() < 0.3 else pick.choice([b for b in range(90) if b % 7])
        seconds = max(0, batch * 10 + pick.randrange(-80, 10))
        rows.append((batch, pick.randrange(2), i, start + dt.timedelta(seconds=seconds), pick.choice(["a", "b", "c", None]),
                     pick.choice([None, 10.0, 20.5]), pick.choice(["x", "é", "y", None]), pick.choice([True, False, None])))
    schema = "batch_id long, msg_partition int, msg_offset long, msg_time timestamp, vehicle_id string, speed double, status string, delay_flag boolean"
    messages = spark.createDataFrame(rows, schema).repartition(5)
    offsets = spark.createDataFrame([(b, p, start + dt.timedelta(seconds=b + p)) for b in range(90) for p in range(2)],
                                    "batch_id long, msg_partition int, committed_at timestamp")

    def save(frame, name):
        path = f"{scratch}/{name}-{uuid.uuid4().hex}"
        frame.write.parquet(path)
        return spark.read.parquet(path)

    found = timeline.live_view_timeline(messages, offsets, save, n=20, slice_batches=4)
    assert figures(found) == replayed(messages.collect(), 20)
    assert {r.batch_id: r.committed_at for r in found.collect()}[8] == start + dt.timedelta(seconds=9)
    assert timeline.live_view_timeline(messages.limit(0), offsets, save).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_recorded_batches(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    spans = {(r.msg_partition, offset): r.batch_id for r in spark.read.parquet(f"{folder}/dashboard_offsets.parquet").collect()
             for offset in range(r.start_offset, r.end_offset)}
    lookup = spark.createDataFrame([(p, o, b) for (p, o), b in spans.items()], "msg_partition int, msg_offset long, batch_id long")
    messages = jobs.live_messages(spark, folder).join(lookup, ["msg_partition", "msg_offset"]).collect()
    assert figures(jobs.live_view_timeline(spark, folder)) == replayed(messages, 1000)
