"""Tumbling event-time windows and the watermark over recorded micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra import defaults


def events_per_window(events: DataFrame, duration: str = defaults.WINDOW_DURATION,
                      by: list[str] | None = None) -> DataFrame:
    """Events per tumbling event-time window, starts aligned to the epoch.

    Counts events, not distinct deliveries.  Events without a time fall in no
    window.  ``by`` adds grouping columns (such as the batch id).  The same
    expression runs in a stream (update or complete mode without a watermark,
    append mode with one).
    """
    return (
        events.filter(F.col("event_time").isNotNull())
        .groupBy(*(by or []), F.window("event_time", duration).alias("window"))
        .agg(F.count(F.lit(1)).alias("delivery_count"))
    )


def batch_watermarks(batched_events: DataFrame, delay: str = defaults.WATERMARK_DELAY) -> DataFrame:
    """The watermark in force as each micro-batch begins.

    It is the greatest event time of all earlier batches minus the delay, and
    NULL before any event time was seen.  The table has one row per batch
    that holds events, so the running maximum runs over batch metadata only.
    """
    per_batch = batched_events.groupBy("batch_id").agg(F.max("event_time").alias("_batch_max"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(
        "batch_id",
        (F.max("_batch_max").over(earlier) - F.expr(f"INTERVAL {delay}")).alias("watermark"),
    )


def mark_late_events(
    batched_events: DataFrame,
    duration: str = defaults.WINDOW_DURATION,
    delay: str = defaults.WATERMARK_DELAY,
) -> DataFrame:
    """Add each event's window end, the watermark of its batch, and ``late``.

    An event is late when its window ends at or before the watermark in force
    as its batch begins: a streaming aggregation in append mode drops it.
    """
    marks = batch_watermarks(batched_events, delay)
    window_end = F.window("event_time", duration).getField("end")
    return (
        batched_events.join(marks, "batch_id", "left")
        .withColumn("window_end", window_end)
        .withColumn("late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False)))
    )


def drop_late_events(events: DataFrame, duration: str = defaults.WINDOW_DURATION) -> DataFrame:
    """Events whose window was still open at the ``watermark`` that each one brings."""
    closed = F.col("_window.end") <= F.col("watermark")
    return events.withColumn("_window", F.window("event_time", duration)).filter(~F.coalesce(closed, F.lit(False))).drop("_window")


def batch_groups(marks: DataFrame, groups: int) -> DataFrame:
    """Deal the batches of ``batch_watermarks``, in their order, into a number of ``group``s."""
    return marks.withColumn("group", F.ntile(groups).over(Window.orderBy("batch_id")).cast("long"))


def late_arrivals(
    batched_events: DataFrame,
    duration: str = defaults.WINDOW_DURATION,
    delay: str = defaults.WATERMARK_DELAY,
) -> DataFrame:
    """The events a watermarked window count drops, with the watermark they missed."""
    marked = mark_late_events(batched_events, duration, delay)
    return marked.filter(F.col("event_time").isNotNull() & F.col("late")).select(
        "msg_partition", "msg_offset", "batch_id", "event_time", "msg_time", "window_end", "watermark"
    )


def closed_window_counts(
    batched_events: DataFrame,
    duration: str = defaults.WINDOW_DURATION,
    delay: str = defaults.WATERMARK_DELAY,
) -> DataFrame:
    """Window counts as an append-mode stream emits them over these batches.

    Late events are left out, and only windows that end at or before the final
    watermark (greatest event time minus the delay) are emitted.
    """
    marked = mark_late_events(batched_events, duration, delay)
    final_mark = batched_events.select(
        F.max("event_time") - F.expr(f"INTERVAL {delay}")
    ).scalar()
    counts = events_per_window(marked.filter(~F.col("late")), duration)
    return counts.filter(F.col("window.end") <= final_mark)
