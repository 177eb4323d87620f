"""Report aggregates over enriched events.

Every operator takes an optional ``by`` list of extra grouping columns.  With
none it covers the whole input (one-row sections always give exactly one
row); with ``by=["batch_id"]`` the same figures come out per micro-batch in
one distributed aggregation, instead of one job per batch.

All aggregates are partial-then-final hash aggregations, so a hot key is
combined on the map side before the shuffle.  Rounding is half up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra import defaults
from telemetra.functions.stats import percent, rounded_mean


def _keys(by: Sequence[str] | None) -> list[str]:
    return list(by or [])


def fleet_summary_columns(approximate: bool = False, rsd: float = defaults.DISTINCT_RSD) -> list[Column]:
    """Aggregate expressions of the fleet summary, unrounded."""

    def distinct(c: str) -> Column:
        if approximate:
            return F.approx_count_distinct(c, rsd)
        return F.count_distinct(c)

    return [
        F.count(F.lit(1)).alias("total_events"),
        F.avg("speed").alias("average_speed"),
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
        F.stddev_samp("speed").alias("speed_stddev"),
        F.avg("latitude").alias("avg_latitude"),
        F.avg("longitude").alias("avg_longitude"),
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
        distinct("status").alias("unique_statuses"),
        distinct("vehicle_id").alias("unique_vehicles"),
        distinct("delivery_id").alias("unique_deliveries"),
        distinct("driver_name").alias("unique_drivers"),
        F.avg("eta_minutes").alias("avg_eta_minutes"),
        F.min("eta_minutes").alias("min_eta_minutes"),
        F.max("eta_minutes").alias("max_eta_minutes"),
    ]


def spatial_metrics_columns() -> list[Column]:
    """Aggregate expressions of the spatial spread, 4 decimals, plain degrees."""
    return [
        rounded_mean("latitude", 4).alias("center_latitude"),
        rounded_mean("longitude", 4).alias("center_longitude"),
        F.round(F.max("latitude") - F.min("latitude"), 4).alias("latitude_range"),
        F.round(F.max("longitude") - F.min("longitude"), 4).alias("longitude_range"),
        F.round(F.stddev_samp("latitude"), 4).alias("latitude_spread"),
        F.round(F.stddev_samp("longitude"), 4).alias("longitude_spread"),
    ]


def safety_metrics_columns(
    speeding_above: float = defaults.SPEEDING_KMH,
    slow_below: float = defaults.SLOW_SPEED_KMH,
    hard_limit: float = defaults.HARD_LIMIT_KMH,
) -> list[Column]:
    """Aggregate expressions of the driving-safety summary; all bounds strict."""
    speed = F.col("speed")
    return [
        F.count_if(speed > F.lit(speeding_above)).alias("speeding_events"),
        F.count_if(speed < F.lit(slow_below)).alias("slow_events"),
        rounded_mean("speed", 2).alias("overall_avg_speed"),
        F.round(F.max("speed"), 2).alias("max_speed_observed"),
        F.count_distinct(F.when(speed > F.lit(hard_limit), F.col("vehicle_id"))).alias(
            "vehicles_exceeding_100kmh"
        ),
    ]


def fleet_summary(events: DataFrame, by: Sequence[str] | None = None, approximate: bool = False) -> DataFrame:
    """Counts, speed statistics, position bounds, distinct entities and ETA statistics.

    Exact distinct counts by default; ``approximate=True`` uses HyperLogLog++
    sketches, which avoid one extra shuffle per counted column on very large
    inputs.
    """
    return events.groupBy(*_keys(by)).agg(*fleet_summary_columns(approximate))


def spatial_metrics(events: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Centre, range and sample standard deviation of latitude and longitude."""
    return events.groupBy(*_keys(by)).agg(*spatial_metrics_columns())


def safety_metrics(events: DataFrame, by: Sequence[str] | None = None, **thresholds) -> DataFrame:
    """Speeding and slow events, mean and top speed, vehicles over the hard limit."""
    return events.groupBy(*_keys(by)).agg(*safety_metrics_columns(**thresholds))


def batch_summaries(events: DataFrame, by: Sequence[str] = ("batch_id",)) -> DataFrame:
    """The three one-row report sections side by side, in one aggregation per group."""
    cols = fleet_summary_columns() + spatial_metrics_columns() + safety_metrics_columns()
    return events.groupBy(*_keys(by)).agg(*cols)


def status_breakdown(events: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Per status: events and mean speed, ETA and position, most frequent first."""
    keys = _keys(by)
    found = (
        events.groupBy(*keys, "status")
        .agg(
            F.count(F.lit(1)).alias("count"),
            rounded_mean("speed", 2).alias("avg_speed"),
            rounded_mean("eta_minutes", 2).alias("avg_eta"),
            rounded_mean("latitude", 4).alias("avg_latitude"),
            rounded_mean("longitude", 4).alias("avg_longitude"),
        )
    )
    return found if by else found.orderBy(F.desc("count"), F.asc_nulls_first("status"))


def _lower_median(c: str, exact: bool, accuracy: int) -> Column:
    if exact:
        # The value at rank ceil(n/2): never interpolated.
        return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})")
    return F.percentile_approx(c, 0.5, accuracy)


def delay_metrics(
    events: DataFrame,
    by: Sequence[str] | None = None,
    exact: bool = False,
    accuracy: int = defaults.MEDIAN_ACCURACY,
) -> DataFrame:
    """Per delay flag: events, mean speed and ETA, and lower medians of both.

    Medians are approximate (rank error at most n / ``accuracy``) by default
    and exact with ``exact=True``.  Both keep bounded state per group.
    """
    keys = _keys(by)
    found = (
        events.groupBy(*keys, "delay_flag")
        .agg(
            F.count(F.lit(1)).alias("count"),
            rounded_mean("speed", 2).alias("avg_speed"),
            rounded_mean("eta_minutes", 2).alias("avg_eta"),
            F.round(_lower_median("speed", exact, accuracy), 2).alias("median_speed"),
            F.round(_lower_median("eta_minutes", exact, accuracy), 2).alias("median_eta"),
        )
    )
    return found if by else found.orderBy("delay_flag")


def vehicle_performance(events: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Per vehicle and driver: updates, speeds, delays and the delay percentage.

    Sorted by updates, most first, then vehicle and driver.
    """
    keys = _keys(by)
    flag = F.col("delay_flag")
    found = (
        events.groupBy(*keys, "vehicle_id", "driver_name")
        .agg(
            F.count(F.lit(1)).alias("total_updates"),
            rounded_mean("speed", 2).alias("avg_speed"),
            F.round(F.max("speed"), 2).alias("max_speed"),
            F.round(F.min("speed"), 2).alias("min_speed"),
            F.count_if(flag).alias("delayed_updates"),
            F.count_if(~flag).alias("on_time_updates"),
            rounded_mean("eta_minutes", 2).alias("avg_eta"),
            rounded_mean("latitude", 4).alias("avg_latitude"),
            rounded_mean("longitude", 4).alias("avg_longitude"),
        )
        .withColumn(
            "delay_percentage",
            F.round(percent(F.col("delayed_updates"), F.col("total_updates")), 2),
        )
    )
    return found if by else found.orderBy(F.desc("total_updates"), F.asc_nulls_first("vehicle_id"), F.asc_nulls_first("driver_name"))


def with_time_parts(events: DataFrame) -> DataFrame:
    """Add hour of day, day of week (1 = Sunday) and date text of ``event_time``.

    Calendar parts follow the session time zone, which jobs set to UTC.
    """
    t = F.col("event_time")
    return events.withColumns({
        "hour_of_day": F.hour(t),
        "day_of_week": F.dayofweek(t),
        "date": F.date_format(t, "yyyy-MM-dd"),
    })


def event_time_parts(events: DataFrame) -> DataFrame:
    """Per event: identity, event time and its calendar parts."""
    return with_time_parts(events).select(
        "msg_partition", "msg_offset", "event_time", "hour_of_day", "day_of_week", "date"
    )


def hourly_metrics(events: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Per hour of day, pooling all dates: events, mean speed and delays."""
    keys = _keys(by)
    found = (
        events.groupBy(*keys, F.hour("event_time").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            rounded_mean("speed", 2).alias("avg_speed"),
            F.count_if(F.col("delay_flag")).alias("delays"),
        )
    )
    return found if by else found.orderBy(F.asc_nulls_first("hour_of_day"))
