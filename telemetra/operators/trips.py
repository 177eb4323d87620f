"""Deliveries as trips: their length in time and distance, and how good arrival estimates were.

Only events with a delivery id and an event time count.  A delivery arrives with its earliest
event of status ``delivered``.  Start and arrival of every delivery come from a partial
aggregation and are joined back, so a delivery with very many events never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra import defaults
from telemetra.operators.sequence import with_neighbours

# Width of the time slices in which a trip's path is followed.
PATH_SLICE_SECONDS = 900


def minutes_between(start: Column, end: Column) -> Column:
    """Minutes from start to end, fraction kept."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 60e6


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two positions in degrees on a sphere, by the haversine formula."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * defaults.EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def trip_events(events: DataFrame) -> DataFrame:
    """Events that belong to a delivery at a known time."""
    return events.filter(F.col("delivery_id").isNotNull() & F.col("event_time").isNotNull())


def trip_times(events: DataFrame) -> DataFrame:
    """``started_at`` and ``delivered_at`` (NULL while under way) of every delivery."""
    delivered = F.when(F.col("status") == defaults.DELIVERED_STATUS, F.col("event_time"))
    return trip_events(events).groupBy("delivery_id").agg(
        F.min("event_time").alias("started_at"), F.min(delivered).alias("delivered_at")
    )


def with_trip_times(events: DataFrame) -> DataFrame:
    """Trip events with their delivery's ``started_at`` and ``delivered_at``."""
    return trip_events(events).join(trip_times(events), "delivery_id")


def delivery_trips(events: DataFrame, slice_seconds: int = PATH_SLICE_SECONDS) -> DataFrame:
    """One row per delivery: events, start, end, duration, distance driven, delays and delivery time.

    The distance adds up the great-circle steps between neighbouring positions,
    ordered by event time, then partition and offset.  Steps are taken within time
    slices and across their borders, so one long delivery spreads over many tasks.
    """
    placed = trip_events(events).withColumn("position", F.struct("latitude", "longitude"))
    steps = with_neighbours(
        placed, ["delivery_id"], "event_time", ["msg_partition", "msg_offset"], "position", "left", "reached", slice_seconds
    )
    step = great_circle_km(F.col("left.latitude"), F.col("left.longitude"), F.col("latitude"), F.col("longitude"))
    delivered = F.when(F.col("status") == defaults.DELIVERED_STATUS, F.col("event_time"))
    trips = steps.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        F.coalesce(F.sum(step), F.lit(0.0)).alias("distance_km"),
        F.count_if("delay_flag").alias("delayed_events"),
        F.min(delivered).alias("delivered_at"),
    )
    return trips.select(
        "delivery_id", "events", "started_at", "ended_at", minutes_between(F.col("started_at"), F.col("ended_at")).alias("duration_minutes"),
        "distance_km", "delayed_events", "delivered_at",
    )


def arrival_estimates(events: DataFrame) -> DataFrame:
    """Events that estimated an arrival that came later: ``status``, ``eta_minutes``, ``actual`` minutes and ``error``."""
    open_events = with_trip_times(events).filter(
        F.col("eta_minutes").isNotNull() & (F.col("event_time") < F.col("delivered_at"))
    )
    actual = minutes_between(F.col("event_time"), F.col("delivered_at"))
    return open_events.select("status", "eta_minutes", actual.alias("actual"), (F.col("eta_minutes") - actual).alias("error"))


def exact_lower_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Per group the value at rank ceil(n/2), exact for groups of any size.  NULL values don't count.

    Approximate quantiles just below and above the middle bound the median.  Only the
    distinct values between them are put in order, about one in two thousand rows, and the
    others are counted.
    """
    accuracy = defaults.MEDIAN_ACCURACY
    margin = 2.0 / accuracy
    keyed = rows.filter(F.col(value).isNotNull()).select(F.struct(group).alias("_group"), F.col(value).alias("_value"))
    bounds = keyed.groupBy("_group").agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_value", [0.5 - margin, 0.5 + margin], accuracy).alias("_bounds")
    )
    # The bounds, one row per group, go to the rows: a join by group would gather a whole group in one
    # task.  Values below the lower bound share one row per group.
    bounded = keyed.join(F.broadcast(bounds), "_group").filter(F.col("_value") <= F.col("_bounds")[1])
    near = F.when(F.col("_value") >= F.col("_bounds")[0], F.col("_value"))
    counts = bounded.groupBy("_group", "_n", near.alias("_value")).agg(F.count(F.lit(1)).alias("_copies"))
    so_far = Window.partitionBy("_group").orderBy(F.asc_nulls_first("_value")).rowsBetween(Window.unboundedPreceding, 0)
    reached = counts.withColumn("_rank", F.sum("_copies").over(so_far)).filter(2 * F.col("_rank") >= F.col("_n"))
    return reached.groupBy("_group").agg(F.min("_value").alias("median")).select(f"_group.{group}", "median")


def eta_accuracy(estimates: DataFrame) -> DataFrame:
    """Per status, how far the estimates of ``arrival_estimates`` were off; NULL is a status of its own."""
    figures = estimates.groupBy("status").agg(
        F.count(F.lit(1)).alias("estimates"),
        F.avg("eta_minutes").alias("avg_eta"),
        F.avg("actual").alias("avg_actual"),
        F.avg("error").alias("avg_error"),
        F.avg(F.abs("error")).alias("avg_abs_error"),
    )
    medians = exact_lower_medians(estimates.withColumn("error", F.abs("error")), "status", "error")
    medians = medians.select(F.col("status").alias("_status"), F.col("median").alias("median_abs_error"))
    return figures.join(medians, F.col("status").eqNullSafe(F.col("_status")), "left").drop("_status")


def delay_episodes(events: DataFrame, slice_seconds: int = PATH_SLICE_SECONDS) -> DataFrame:
    """One row per delay: an unbroken run of delayed events of a delivery before its arrival.

    A delay lasts until the delivery's next event, else its arrival, else the run's last event.
    Runs are summed per time slice first.  Their pieces, few per slice, are then joined
    across slices, so no task holds a whole delivery's events.
    """
    ties = ["msg_partition", "msg_offset"]
    under_way = with_trip_times(events).filter(F.col("delivered_at").isNull() | (F.col("event_time") < F.col("delivered_at")))
    near = with_neighbours(
        under_way.withColumn("state", F.struct("delay_flag", "event_time")), ["delivery_id"], "event_time", ties, "state", "before", "after", slice_seconds
    )
    in_slice = Window.partitionBy("delivery_id", "slice").orderBy("event_time", *ties)
    begins = (~F.coalesce("before.delay_flag", F.lit(False))).cast("int")
    delayed = near.filter("delay_flag").withColumn("slice", F.floor(F.unix_micros("event_time") / (slice_seconds * 1_000_000)))
    # Within a slice, piece 0 goes on from an earlier one, and each start opens the next piece.
    pieces = delayed.withColumn("piece", F.sum(begins).over(in_slice)).groupBy("delivery_id", "slice", "piece").agg(
        F.min(F.struct("event_time", *ties, "vehicle_id")).alias("first"),
        F.max(F.struct("event_time", *ties, F.coalesce("after.event_time", "delivered_at", "event_time").alias("ended_at"))).alias("last"),
        F.count(F.lit(1)).alias("n"), F.sum("latitude").alias("latitudes"), F.sum("longitude").alias("longitudes"),
    )
    across = Window.partitionBy("delivery_id").orderBy("slice", "piece")
    runs = pieces.withColumn("run", F.sum((F.col("piece") > 0).cast("int")).over(across)).groupBy("delivery_id", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("events"),
        (F.sum("latitudes") / F.sum("n")).alias("latitude"), (F.sum("longitudes") / F.sum("n")).alias("longitude"),
    )
    started, ended = F.col("first.event_time"), F.col("last.ended_at")
    return runs.select(
        "first.msg_partition", "first.msg_offset", "delivery_id", "first.vehicle_id", started.alias("started_at"), ended.alias("ended_at"),
        minutes_between(started, ended).alias("duration_minutes"), "events", "latitude", "longitude",
    )
