"""Winning back events that cleaning dropped.

Damaged payloads are read again with looser rules, and a missing position is taken from
the delivery's enriched events right before and after.  A delivery with very many events is
cut into time slices: a message finds its neighbours in its own slice, or else in the
nearest slice that has events, of which only the first and last one are looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.operators.enrich import enrich_events
from telemetra.operators.parse import parse_dashboard_messages, parse_gps_messages
from telemetra.operators.trips import trip_events
from telemetra.schema import MESSAGE_COLUMNS, MESSAGE_KEY, PARSED_COLUMNS

COORDINATES = ("latitude", "longitude")
# A JSON array's content.
ARRAY_CONTENT = r"(?s)^[ \t\r\n]*\[(.*)\][ \t\r\n]*$"
# Width of the time slices in which neighbours are looked for.
SLICE_SECONDS = 900


def dropped_messages(messages: DataFrame) -> DataFrame:
    """The distinct topic messages that cleaning drops."""
    parsed = parse_gps_messages(messages, keep=("value",))
    usable = F.lit(True)
    for c in COORDINATES:
        usable = usable & F.col(c).isNotNull() & ~F.isnan(c)
    usable = usable & (F.col("speed") >= 0) & ~F.isnan("speed")
    return parsed.filter(~F.coalesce(usable, F.lit(False))).select(*MESSAGE_COLUMNS, "value").dropDuplicates(list(MESSAGE_KEY))


def read_again(messages: DataFrame) -> DataFrame:
    """Typed wire events in which quoted numbers count, and an array of one object counts as that object."""
    text = F.col("value").cast("string")
    content = F.when(text.rlike(ARRAY_CONTENT), F.regexp_extract(text, ARRAY_CONTENT, 1)).otherwise(text)
    return parse_dashboard_messages(messages.withColumn("value", content.cast("binary"))).select(*PARSED_COLUMNS)


def with_surrounding(wanted: DataFrame, events: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Add ``before`` and ``after``, the delivery's events around each ``wanted`` row.

    ``before`` is the last event at or before the row's time, ``after`` the first one later;
    each holds ``event_time``, ``latitude`` and ``longitude``, or is NULL.  All ``wanted`` rows
    need a delivery id and a time.
    """
    event = F.struct("event_time", *MESSAGE_KEY, *COORDINATES)
    known = trip_events(events).select("delivery_id", "event_time", event.alias("event"), F.lit(None).cast(wanted.schema).alias("row"))
    asking = wanted.select("delivery_id", "event_time", F.lit(None).cast(known.schema["event"].dataType).alias("event"), F.struct(*wanted.columns).alias("row"))
    both = known.unionByName(asking).withColumn("slice", F.floor(F.unix_micros("event_time") / (slice_seconds * 1_000_000)))

    by_slice = Window.partitionBy("delivery_id")
    edges = both.groupBy("delivery_id", "slice").agg(F.min("event").alias("first"), F.max("event").alias("last"))
    other = lambda c, order: F.last(c, ignorenulls=True).over(by_slice.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    edges = edges.select("delivery_id", "slice", other("last", F.asc("slice")).alias("earlier"), other("first", F.desc("slice")).alias("later"))

    # At equal times events come before the row that asks, in both directions.
    inside = Window.partitionBy("delivery_id", "slice")
    asks = F.col("row").isNotNull()
    forward = inside.orderBy("event_time", asks, "event").rowsBetween(Window.unboundedPreceding, 0)
    backward = inside.orderBy(F.desc("event_time"), asks.desc(), F.desc("event")).rowsBetween(Window.unboundedPreceding, 0)
    near = both.select(
        "delivery_id", "slice", "row",
        F.last("event", ignorenulls=True).over(forward).alias("before"), F.last("event", ignorenulls=True).over(backward).alias("after"),
    ).filter(asks)
    return near.join(edges, ["delivery_id", "slice"]).select(
        "row.*", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after")
    )


def between(name: str) -> Column:
    """A coordinate on the straight line from ``before`` to ``after``, at the row's time."""
    micros = lambda c: F.unix_micros(F.col(c))
    share = (micros("event_time") - micros("before.event_time")) / (micros("after.event_time") - micros("before.event_time"))
    return F.col(f"before.{name}") + (F.col(f"after.{name}") - F.col(f"before.{name}")) * share


def recover_events(messages: DataFrame, events: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Dropped ``messages`` that are usable after all, in the form of the enriched ``events``.

    ``interpolated`` tells whether a coordinate was filled in.  Recovered events never serve
    as neighbours.
    """
    again = read_again(dropped_messages(messages)).filter("speed >= 0")
    lacking = F.col("latitude").isNull() | F.col("longitude").isNull()
    whole = again.filter(~lacking).withColumn("interpolated", F.lit(False))
    filled = with_surrounding(trip_events(again.filter(lacking)), events, slice_seconds)
    filled = filled.withColumns({c: F.coalesce(c, between(c)) for c in COORDINATES}).withColumn("interpolated", F.lit(True))
    return enrich_events(whole.unionByName(filled.select(*whole.columns)), keep=("interpolated",))
