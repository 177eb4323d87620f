"""Structured Streaming jobs over the raw and the enriched topic.

Every job takes its source reader's output (a streaming DataFrame of topic
messages), an output location and a checkpoint location, and returns the
started query or queries.  ``trigger=None`` runs to completion on what is
available (backfill and tests); a duration such as ``"3 seconds"`` keeps the
job running.  Restarting a job from the same checkpoint resumes exactly
where it stopped.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetra import defaults
from telemetra.operators import live as live_ops
from telemetra.operators.enrich import enrich_events
from telemetra.operators.parse import parse_dashboard_messages, parse_gps_messages
from telemetra.operators.windows import drop_late_events, events_per_window
from telemetra.schema import MESSAGE_KEY
from telemetra.streaming.files import batch_folders, committed, remove_folder, write_once

log = logging.getLogger(__name__)
from telemetra.streaming.sinks import (
    HistorySink,
    ReportSink,
    apply_trigger,
    console_sink,
    foreach_batch_sink,
    topic_sink,
)


def enriched_stream(messages: DataFrame, dedupe: bool = True, dedupe_delay: str | None = None) -> DataFrame:
    """Parse and enrich a stream of raw messages.

    With ``dedupe`` (for sources that may repeat a message, such as dumps) one
    row per (partition, offset) is kept; the state holds one key per message.
    ``dedupe_delay`` (such as ``"1 hour"``) bounds that state: copies are then
    recognised only within that much broker time of each other.  A Kafka
    source never repeats an offset within one checkpoint, so it can pass
    ``dedupe=False``.
    """
    if dedupe and dedupe_delay:
        messages = messages.withWatermark("msg_time", dedupe_delay).dropDuplicatesWithinWatermark(MESSAGE_KEY)
    elif dedupe:
        messages = messages.dropDuplicates(MESSAGE_KEY)
    return enrich_events(parse_gps_messages(messages))


def enrich_stream(messages: DataFrame, output: str, checkpoint: str, trigger: str | None = None,
                  dedupe: bool = True) -> StreamingQuery:
    """Append enriched events to a Parquet folder, exactly once per message."""
    writer = (
        enriched_stream(messages, dedupe).writeStream.format("parquet")
        .option("path", output).option("checkpointLocation", checkpoint).outputMode("append")
    )
    return apply_trigger(writer, trigger).start()


def windowed_counts_stream(events: DataFrame, output: str, checkpoint: str,
                           duration: str = defaults.WINDOW_DURATION,
                           delay: str = defaults.WATERMARK_DELAY,
                           trigger: str | None = None) -> StreamingQuery:
    """Window counts in append mode: each window is written once, when it closes.

    Events whose window already closed when their batch began are dropped.  A micro-batch may
    hold several recorded batches: their events then bring the ``watermark`` that theirs began with.
    """
    if "watermark" in events.columns:
        events = drop_late_events(events, duration)
    marked = events.withColumn("event_time", F.col("event_time").cast("timestamp")).withWatermark("event_time", delay)
    writer = (
        events_per_window(marked, duration).writeStream.format("parquet")
        .option("path", output).option("checkpointLocation", checkpoint).outputMode("append")
    )
    return apply_trigger(writer, trigger).start()


class KeyedUpdates:
    """Write the rows an update-mode aggregation changed in a batch to ``batch_id=<n>``.

    Readers take, per key, the row of the greatest batch id (``latest_state``).
    A replay leaves a committed batch as it is; rows that a half-finished attempt
    left are equal to the new ones, so readers see one state either way.
    """

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        path = f"{self.root}/batch_id={batch_id}"
        if not committed(batch.sparkSession, path):
            batch.write.mode("append").parquet(path)


def latest_state(spark, root: str, key: list[str]) -> DataFrame:
    """The final state of an update-mode aggregation written by ``KeyedUpdates``."""
    updates = spark.read.option("basePath", root).parquet(root)
    value_cols = [c for c in updates.columns if c not in key and c != "batch_id"]
    last = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in value_cols])).alias("_last")
    return updates.groupBy(*key).agg(last).select(*key, *[F.col(f"_last.{c}").alias(c) for c in value_cols])


def aggregate_updates_stream(aggregated: DataFrame, root: str, checkpoint: str,
                             trigger: str | None = None) -> StreamingQuery:
    """Run an aggregation in update mode and keep its changes per batch."""
    writer = (
        aggregated.writeStream.outputMode("update").foreachBatch(KeyedUpdates(root))
        .option("checkpointLocation", checkpoint)
    )
    return apply_trigger(writer, trigger).start()


def minute_trend_updates(events: DataFrame) -> DataFrame:
    """Per UTC minute of event time: mean speed and events with a vehicle id."""
    return (
        events.filter(F.col("event_time").isNotNull())
        .groupBy(F.window("event_time", "1 minute").getField("start").alias("minute"))
        .agg(F.avg("speed").alias("avg_speed"), F.count("vehicle_id").alias("event_count"))
    )


# Live metrics recomputed for every snapshot, by output name.
LIVE_METRICS = {
    "live_kpis": live_ops.live_kpis,
    "delay_rate": live_ops.delay_rate,
    "top_status": live_ops.top_status,
    "status_distribution": live_ops.status_distribution,
    "delay_distribution": live_ops.delay_distribution,
    "vehicle_speed_stats": live_ops.vehicle_speed_stats,
    "vehicle_speed_delays": live_ops.vehicle_speed_delays,
    "vehicle_table": live_ops.vehicle_table,
    "speed_histogram": live_ops.speed_histogram,
    "geo_extent": live_ops.geo_extent,
    "map_points": live_ops.map_points,
    "latest_events": live_ops.latest_events,
    "minute_trend": live_ops.minute_trend,
}


class LiveSnapshot:
    """Keep the live working set and its metrics, one snapshot per micro-batch.

    A snapshot is the ``n`` most recent messages by arrival among the previous
    snapshot and the new batch.  It is written once under
    ``snapshots/batch_id=<n>``, never over the snapshot being read; the metrics of the live events in
    it go under ``metrics/batch_id=<n>/<metric>``.  Of the snapshots written
    in this run only the last ``retain`` are kept.  After a restart the job
    continues from the newest snapshot older than the replayed batch.
    """

    def __init__(self, root: str, n: int = defaults.RECENT_EVENTS, retain: int = 2):
        self.root = root
        self.n = int(n)
        self.retain = max(int(retain), 1)
        self.written: list[int] = []

    def snapshot_path(self, batch_id: int) -> str:
        return f"{self.root}/snapshots/batch_id={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        incoming = parse_dashboard_messages(batch.dropDuplicates(MESSAGE_KEY))
        earlier = [b for b in batch_folders(spark, f"{self.root}/snapshots") if b < batch_id]
        if earlier:
            previous = spark.read.parquet(self.snapshot_path(earlier[-1]))
            incoming = incoming.unionByName(previous).dropDuplicates(MESSAGE_KEY)
        snapshot = live_ops.recent_events(incoming, self.n)
        write_once(spark, snapshot, self.snapshot_path(batch_id))
        live = live_ops.live_events(spark.read.parquet(self.snapshot_path(batch_id)))
        for name, metric in LIVE_METRICS.items():
            write_once(spark, metric(live), f"{self.root}/metrics/batch_id={batch_id}/{name}")
        self.written.append(batch_id)
        while len(self.written) > self.retain:
            old = self.written.pop(0)
            remove_folder(spark, self.snapshot_path(old))
            remove_folder(spark, f"{self.root}/metrics/batch_id={old}")


def latest_snapshot(spark, root: str) -> DataFrame | None:
    """The newest stored snapshot, or None before the first batch."""
    ids = batch_folders(spark, f"{root}/snapshots")
    if not ids:
        return None
    return spark.read.parquet(f"{root}/snapshots/batch_id={ids[-1]}")


def latest_metric(spark, root: str, name: str) -> DataFrame | None:
    """A live metric as stored for the newest snapshot, or None before the first batch."""
    ids = batch_folders(spark, f"{root}/metrics")
    if not ids:
        return None
    return spark.read.parquet(f"{root}/metrics/batch_id={ids[-1]}/{name}")


def latest_metrics(spark, root: str, names: list[str]) -> DataFrame:
    """Several live metrics of the newest snapshot in one table, told apart by ``metric``.

    Columns that a metric lacks are NULL.
    """
    stored = [latest_metric(spark, root, name).withColumn("metric", F.lit(name)) for name in names]
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), stored)


def live_snapshot_stream(messages: DataFrame, root: str, checkpoint: str,
                         n: int = defaults.RECENT_EVENTS,
                         trigger: str | None = defaults.LIVE_TRIGGER) -> StreamingQuery:
    """Maintain the live snapshot over the enriched topic, every few seconds by default."""
    return foreach_batch_sink(messages, LiveSnapshot(root, n), checkpoint, trigger)


def fan_out(messages: DataFrame, root: str, trigger: str | None = None,
            kafka_servers: str | None = None, topic: str | None = None,
            history: HistorySink | None = None, console_rows: int = 10,
            clock: str | None = None, dedupe: bool = True) -> dict[str, StreamingQuery]:
    """Run one enriched stream into the history, the enriched topic, reports and the console.

    Each sink is its own query with its own checkpoint under ``root``, so each
    restarts on its own.  A sink that fails to start does not stop the others;
    when none starts, the error of the first is raised.
    """
    events = enriched_stream(messages, dedupe)
    starters = {
        "history": lambda: foreach_batch_sink(
            events, history or HistorySink(path=f"{root}/history"), f"{root}/checkpoints/history", trigger, "history"),
        "topic": lambda: topic_sink(
            events, f"{root}/checkpoints/topic", path=f"{root}/topic", kafka_servers=kafka_servers,
            topic=topic, trigger=trigger),
        "reports": lambda: foreach_batch_sink(
            events, ReportSink(f"{root}/reports", clock), f"{root}/checkpoints/reports", trigger, "reports"),
        "console": lambda: console_sink(
            events, f"{root}/checkpoints/console", num_rows=console_rows, trigger=trigger),
    }
    started, errors = {}, {}
    for name, start in starters.items():
        try:
            started[name] = start()
        except Exception as exc:
            log.error("sink %s failed to start: %s", name, exc)
            errors[name] = exc
    if not started:
        raise next(iter(errors.values()))
    return started


def await_all(queries) -> None:
    """Wait for every query to finish; raise a failure as soon as it happens."""
    running = list(queries.values()) if isinstance(queries, dict) else [queries]
    while running:
        for q in list(running):
            try:
                ended = q.awaitTermination(1)
            except StreamingQueryException as failure:
                raise RuntimeError(f"streaming query {q.name or q.id} failed: {failure}") from failure
            if ended:
                running.remove(q)
