"""What became of every message of each micro-batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.schema import MESSAGE_KEY, WIRE_FIELDS

# What can become of a message, in the order in which the rules are asked.
OUTCOMES = ("unreadable", "no_position", "bad_speed", "kept")


def _missing(name: str) -> Column:
    return F.col(name).isNull() | F.isnan(name)


def message_outcome() -> Column:
    """The first rule that a parsed message fails, or ``kept``."""
    nothing = reduce(Column.__and__, [F.col(c).isNull() for c in WIRE_FIELDS])
    return (
        F.when(nothing, "unreadable")
        .when(_missing("latitude") | _missing("longitude"), "no_position")
        .when(_missing("speed") | (F.col("speed") < 0), "bad_speed")
        .otherwise("kept")
    )


def batch_message_audit(parsed: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per micro-batch of the manifest: messages expected, found, missing, and found by outcome.

    ``parsed`` holds typed wire events with their ``batch_id``; copies of a message count once.
    Only the outcome and the message's identity are shuffled.
    """
    outcomes = parsed.select("batch_id", *MESSAGE_KEY, message_outcome().alias("outcome")).distinct()
    found = outcomes.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("messages"), *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES]
    )
    taken = F.greatest(F.col("end_offset") - F.col("start_offset"), F.lit(0))
    expected = offsets.groupBy("batch_id").agg(F.sum(taken).alias("expected"))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return expected.join(found, "batch_id", "left").select(
        "batch_id", "expected", count("messages"), (F.col("expected") - F.coalesce("messages", F.lit(0))).alias("missing"), *map(count, OUTCOMES)
    )
