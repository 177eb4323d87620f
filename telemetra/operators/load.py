"""How many deliveries and vehicles are on the road at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.operators.trips import trip_events

# Width of the time slices in which changes are summed up.
LOAD_SLICE_SECONDS = 3600


def _presence(tours: DataFrame, key: str) -> DataFrame:
    """Changes of the number of ``key`` values under way: one up and one down per unbroken presence."""
    order = Window.partitionBy(key).orderBy("start", "end")
    ended = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("start") > ended, F.lit(True)).cast("int")
    merged = tours.withColumn("new", new).withColumn("stay", F.sum("new").over(order)).groupBy(key, "stay").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    change = lambda time, by: F.struct(F.col(time).alias("time"), F.lit(by).alias(key))
    return merged.select(F.inline(F.array(change("start", 1), change("end", -1))))


def fleet_load(events: DataFrame, slice_seconds: int = LOAD_SLICE_SECONDS) -> DataFrame:
    """Active deliveries and vehicles between every two neighbouring starts or ends of tours.

    A tour is one vehicle's part in one delivery, from its first event until its last.  Changes
    are summed within time slices, and each slice starts from the totals of those before it, so
    only one row per slice is put in order as a whole.
    """
    tours = trip_events(events).filter(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id", "delivery_id").agg(
        F.min("event_time").alias("start"), F.max("event_time").alias("end")
    ).filter("start < end")
    times = tours.select(F.explode(F.array("start", "end")).alias("time"))
    changes = times.unionByName(_presence(tours, "delivery_id"), allowMissingColumns=True).unionByName(
        _presence(tours, "vehicle_id"), allowMissingColumns=True)
    counts = ("delivery_id", "vehicle_id")
    steps = changes.groupBy("time").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]).withColumn(
        "slice", F.floor(F.unix_micros("time") / (slice_seconds * 1_000_000)))
    order = Window.orderBy("slice")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    slices = steps.groupBy("slice").agg(F.min("time").alias("first"), *[F.sum(c).alias(c) for c in counts]).select(
        "slice", F.lead("first").over(order).alias("next"), *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in counts]
    )
    inside = Window.partitionBy("slice").orderBy("time")
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    sums = steps.select("slice", "time", F.lead("time").over(inside).alias("until"), *[F.sum(c).over(so_far).alias(c) for c in counts])
    return sums.join(slices, "slice").select(
        F.col("time").alias("from_time"), F.coalesce("until", "next").alias("until_time"),
        (F.col("delivery_id") + F.col("delivery_id_before")).alias("active_deliveries"),
        (F.col("vehicle_id") + F.col("vehicle_id_before")).alias("active_vehicles"),
    ).filter("until_time IS NOT NULL")
