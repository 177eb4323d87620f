"""Streams over topic dumps: stream equals batch, restarts, replays, late data."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from telemetra.operators import windows
from telemetra.operators.enrich import enrich_events
from telemetra.operators.parse import parse_gps_messages
from telemetra.plans import jobs as plans
from telemetra.schema import ENRICHED_COLUMNS, batch_offsets_schema
from telemetra.session import job_dir
from telemetra.sources import read_topic_dump_stream
from telemetra.streaming import jobs, replay
from tests.golden import golden_messages

# The golden events split into three micro-batches.
BATCHES = [[1, 2, 5, 6], [3, 4, 7], [8, 9, 10, 11, 12]]


def _write_batches(spark, folder, batches=BATCHES, repeat_first=False):
    for i, events in enumerate(batches):
        df = golden_messages(spark, events)
        if repeat_first and i == 1:
            df = df.unionByName(golden_messages(spark, batches[0][:1]))
        df.coalesce(1).write.parquet(f"{folder}/batch-{i:03d}")
    return folder


def _stream(spark, folder):
    return read_topic_dump_stream(spark, f"{folder}/*", max_files_per_trigger=1)


def _batch_enriched(spark):
    return enrich_events(parse_gps_messages(golden_messages(spark)))


def _rows(df, cols=ENRICHED_COLUMNS):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_enrich_stream_equals_batch_and_survives_restart(spark, scratch):
    src = f"{scratch}/in"
    _write_batches(spark, src, BATCHES[:2], repeat_first=True)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    jobs.await_all(jobs.enrich_stream(_stream(spark, src), out, ckpt))
    # More input arrives while the job is stopped; the restart picks up only that.
    golden_messages(spark, BATCHES[2]).coalesce(1).write.parquet(f"{src}/batch-002")
    jobs.await_all(jobs.enrich_stream(_stream(spark, src), out, ckpt))
    jobs.await_all(jobs.enrich_stream(_stream(spark, src), out, ckpt))
    assert _rows(spark.read.parquet(out)) == _rows(_batch_enriched(spark))


def test_watermarked_windows_stream_matches_replay(spark, scratch):
    # Each batch is fed by its own run from the same checkpoint, so the
    # watermark each batch starts with is the one the previous batch left.
    out = f"{scratch}/windows"
    for i, batch in enumerate(BATCHES):
        golden_messages(spark, batch).coalesce(1).write.parquet(f"{scratch}/in/batch-{i:03d}")
        events = jobs.enriched_stream(_stream(spark, f"{scratch}/in"))
        jobs.await_all(jobs.windowed_counts_stream(events, out, f"{scratch}/ckpt"))
    streamed = sorted((r["window"]["start"], r["delivery_count"]) for r in spark.read.parquet(out).collect())

    batched = _batch_enriched(spark).withColumn(
        "batch_id", F.when(F.col("msg_offset").isin(BATCHES[0]), 0).when(F.col("msg_offset").isin(BATCHES[1]), 1)
        .otherwise(2).cast("long"))
    replay = sorted((r["window"]["start"], r["delivery_count"])
                    for r in windows.closed_window_counts(batched).collect())
    assert [(s.hour, s.minute, n) for s, n in replay] == [(8, 0, 4), (8, 5, 1), (9, 0, 1)]
    assert streamed == replay
    late = windows.late_arrivals(batched).collect()
    assert [r["msg_offset"] for r in late] == [12]
    assert all(r["window_end"] <= r["watermark"] for r in late)


def test_minute_trend_stream_final_state(spark, scratch):
    src = _write_batches(spark, f"{scratch}/in")
    events = jobs.enriched_stream(_stream(spark, src))
    trend = jobs.minute_trend_updates(events)
    jobs.await_all(jobs.aggregate_updates_stream(trend, f"{scratch}/updates", f"{scratch}/ckpt"))
    final = {r["minute"]: (r["avg_speed"], r["event_count"])
             for r in jobs.latest_state(spark, f"{scratch}/updates", ["minute"]).collect()}
    batch = {r["minute"]: (r["avg_speed"], r["event_count"])
             for r in jobs.minute_trend_updates(_batch_enriched(spark)).collect()}
    assert final == batch and len(final) == 7


def test_fan_out_restarts_without_duplicates(spark, scratch):
    src = f"{scratch}/in"
    _write_batches(spark, src, BATCHES[:2])
    root = f"{scratch}/fan"
    jobs.await_all(jobs.fan_out(_stream(spark, src), root, clock="2024-01-01T00:00:00Z"))
    golden_messages(spark, BATCHES[2]).coalesce(1).write.parquet(f"{src}/batch-002")
    jobs.await_all(jobs.fan_out(_stream(spark, src), root, clock="2024-01-01T00:00:00Z"))
    jobs.await_all(jobs.fan_out(_stream(spark, src), root, clock="2024-01-01T00:00:00Z"))
    history = spark.read.parquet(f"{root}/history")
    assert history.count() == 8 and history.select("row_id").distinct().count() == 8
    assert spark.read.schema("msg_offset long, value string").json(f"{root}/topic").count() == 8
    assert sorted(int(p.split("=")[1]) for p in os.listdir(f"{root}/reports") if p.startswith("batch_id=")) == [0, 1, 2]


def test_bounded_dedupe_state_keeps_each_message_once(spark, scratch):
    src = f"{scratch}/in"
    _write_batches(spark, src, BATCHES[:2], repeat_first=True)
    out = f"{scratch}/out"
    events = jobs.enriched_stream(_stream(spark, src), dedupe_delay="1 hour")
    writer = events.writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{scratch}/c")
    jobs.await_all(writer.trigger(availableNow=True).start())
    got = spark.read.parquet(out)
    assert got.count() == got.select("msg_partition", "msg_offset").distinct().count() == 7


def test_window_counts_update_mode_final_state_equals_batch(spark, scratch):
    src = _write_batches(spark, f"{scratch}/in")
    counts = windows.events_per_window(jobs.enriched_stream(_stream(spark, src)))
    jobs.await_all(jobs.aggregate_updates_stream(counts, f"{scratch}/updates", f"{scratch}/ckpt"))
    final = {r["window"]["start"]: r["delivery_count"]
             for r in jobs.latest_state(spark, f"{scratch}/updates", ["window"]).collect()}
    batch = {r["window"]["start"]: r["delivery_count"] for r in windows.events_per_window(_batch_enriched(spark)).collect()}
    assert final == batch
    assert sorted((k.hour, k.minute, v) for k, v in final.items()) == [
        (7, 50, 1), (8, 0, 4), (8, 5, 1), (9, 0, 1), (9, 30, 1)]


def _batch_messages(spark):
    batch = F.when(F.col("msg_offset").isin(BATCHES[0]), 0).when(F.col("msg_offset").isin(BATCHES[1]), 1).otherwise(2)
    return golden_messages(spark).withColumn("batch_id", batch.cast("long"))


def test_many_recorded_batches_share_a_micro_batch(spark, scratch):
    golden_messages(spark).write.parquet(f"{scratch}/gps_messages.parquet")
    spans = [(batch, 0, batch, batch + 1, None) for batch in range(1, 31)]
    spark.createDataFrame(spans, batch_offsets_schema()).write.parquet(f"{scratch}/batch_offsets.parquet")
    counted = plans.events_per_window_watermarked(spark, scratch).collect()
    expected = windows.closed_window_counts(plans.batched_events(spark, scratch)).collect()
    assert sorted(map(str, counted)) == sorted(map(str, expected)) and counted
    assert plans.late_arrivals(spark, scratch).count() > 0
    taken = os.listdir(f"{job_dir(spark, 'events_per_window_watermarked', scratch)}/checkpoint/sources/0")
    assert len([name for name in taken if name.isdigit()]) <= 8
