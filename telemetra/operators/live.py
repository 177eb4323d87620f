"""Live-view metrics over events read back from the enriched topic.

They accept any live-event DataFrame: the whole enriched topic, or the
recent working set kept by the live snapshot job.  Events without a speed
are not live events (``live_events``).  Shares use a scalar subquery for
their denominator, so no result is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra import defaults
from telemetra.functions.stats import percent, rounded_mean
from telemetra.schema import LIVE_COLUMNS

# Arrival order of topic messages.
ARRIVAL_ORDER = ["msg_time", "msg_partition", "msg_offset"]


def recent_events(messages: DataFrame, n: int = defaults.RECENT_EVENTS) -> DataFrame:
    """The ``n`` most recent messages by arrival, before any filtering.

    Planned as a top-k: every task keeps its own best ``n`` rows and only
    those are merged.
    """
    return messages.orderBy(*[F.desc(c) for c in ARRIVAL_ORDER]).limit(int(n))


def live_events(events: DataFrame) -> DataFrame:
    """Events with a speed; the others cannot be shown."""
    return events.filter(F.col("speed").isNotNull())


def live_kpis(live: DataFrame) -> DataFrame:
    """Events, mean speed (0 when there are none) and distinct active vehicles."""
    return live.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.coalesce(rounded_mean("speed", 2), F.lit(0.0)).alias("avg_speed"),
        F.count_distinct("vehicle_id").alias("active_vehicles"),
    )


def delay_rate(live: DataFrame) -> DataFrame:
    """Delayed events and their share of all live events, 1 decimal.

    The share is NULL when there are no events or no event has a flag.
    """
    return live.agg(
        F.count_if(F.col("delay_flag")).alias("delay_count"),
        F.when(
            F.count("delay_flag") > 0,
            F.round(percent(F.count_if(F.col("delay_flag")), F.count(F.lit(1))), 1),
        ).alias("delay_pct"),
    )


def status_counts(live: DataFrame) -> DataFrame:
    """Events per non-NULL status."""
    return (
        live.filter(F.col("status").isNotNull())
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_status(live: DataFrame) -> DataFrame:
    """The most frequent status and its count; ties go to the first in code-point order."""
    return (
        status_counts(live)
        .orderBy(F.desc("count"), F.asc("status"))
        .limit(1)
        .select(F.col("status").alias("top_status"), F.col("count").alias("status_count"))
    )


def status_distribution(live: DataFrame) -> DataFrame:
    """Count and percentage share of each status, most frequent first."""
    total = live.filter(F.col("status").isNotNull()).select(F.count(F.lit(1))).scalar()
    return (
        status_counts(live)
        .withColumn("pct", percent(F.col("count"), total))
        .orderBy(F.desc("count"), "status")
    )


def delay_distribution(
    live: DataFrame,
    delayed_label: str = defaults.LIVE_DELAYED_LABEL,
    on_time_label: str = defaults.LIVE_ON_TIME_LABEL,
) -> DataFrame:
    """Count and share of on-time and delayed events; the label follows the flag."""
    flagged = live.filter(F.col("delay_flag").isNotNull())
    total = flagged.select(F.count(F.lit(1))).scalar()
    label = F.when(F.col("delay_flag"), F.lit(delayed_label)).otherwise(F.lit(on_time_label))
    return (
        flagged.groupBy(label.alias("label"))
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("pct", percent(F.col("count"), total))
        .orderBy(F.desc("count"), "label")
    )


def vehicle_speed_delays(live: DataFrame) -> DataFrame:
    """Per vehicle: mean, top and lowest speed (2 decimals) and delayed events.

    Speed statistics and delays group the same rows by the same key, so both
    come from one aggregation rather than a join of two.
    """
    return (
        live.filter(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(
            rounded_mean("speed", 2).alias("avg_speed"),
            F.round(F.max("speed"), 2).alias("max_speed"),
            F.round(F.min("speed"), 2).alias("min_speed"),
            F.count_if(F.col("delay_flag")).alias("delays"),
        )
    )


def vehicle_speed_stats(live: DataFrame) -> DataFrame:
    """Per vehicle: mean, top and lowest speed, 2 decimals."""
    return vehicle_speed_delays(live).drop("delays")


def vehicle_table(live: DataFrame, n: int = defaults.VEHICLE_TABLE_ROWS) -> DataFrame:
    """The first ``n`` vehicles by id with their speeds and delays."""
    return vehicle_speed_delays(live).orderBy("vehicle_id").limit(int(n))


def speed_histogram(live: DataFrame, bins: int = defaults.HISTOGRAM_BINS) -> DataFrame:
    """Speeds in equal-width bins over [min, max], with the mean as a marker.

    Bin i covers [m + (i-1)w, m + iw) with w = (max - min) / bins; the
    maximum goes in the last bin, and every event in bin 1 when all speeds
    are equal.  The three statistics come from one scalar subquery.
    """
    stats = live.select(
        F.struct(
            F.min("speed").alias("lo"),
            F.max("speed").alias("hi"),
            rounded_mean("speed", 1).alias("mean"),
        )
    ).scalar()
    lo, hi = stats.getField("lo"), stats.getField("hi")
    width = (hi - lo) / bins
    index = F.when(width > 0, F.least(F.floor((F.col("speed") - lo) / width) + 1, F.lit(bins))).otherwise(1)
    return (
        live.groupBy(index.cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            "bin",
            (lo + (F.col("bin") - 1) * width).alias("bin_start"),
            (lo + F.col("bin") * width).alias("bin_end"),
            "count",
            stats.getField("mean").alias("mean_speed"),
        )
        .orderBy("bin")
    )


def positioned(live: DataFrame) -> DataFrame:
    """Events with both coordinates."""
    return live.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def geo_extent(live: DataFrame) -> DataFrame:
    """Mean position and coordinate ranges of positioned events, 4 decimals."""
    return positioned(live).agg(
        rounded_mean("latitude", 4).alias("center_latitude"),
        rounded_mean("longitude", 4).alias("center_longitude"),
        F.round(F.max("latitude") - F.min("latitude"), 4).alias("latitude_range"),
        F.round(F.max("longitude") - F.min("longitude"), 4).alias("longitude_range"),
    )


def map_points(live: DataFrame) -> DataFrame:
    """One map point per positioned event (not per vehicle)."""
    return positioned(live).select(
        "msg_partition", "msg_offset", "latitude", "longitude", "status", "speed", "vehicle_id", "driver_name"
    )


def latest_events(live: DataFrame, n: int = defaults.LATEST_EVENTS) -> DataFrame:
    """The ``n`` most recent events, oldest first, speed and ETA rounded for display."""
    return (
        recent_events(live, n)
        .orderBy(*ARRIVAL_ORDER)
        .withColumns({"speed": F.round("speed", 2), "eta_minutes": F.round("eta_minutes", 2)})
        .select(*LIVE_COLUMNS)
    )


def minute_trend(live: DataFrame) -> DataFrame:
    """Per UTC minute of event time: mean speed and events reporting a vehicle."""
    return (
        live.filter(F.col("event_time").isNotNull())
        .groupBy(F.date_trunc("minute", "event_time").alias("minute"))
        .agg(F.avg("speed").alias("avg_speed"), F.count("vehicle_id").alias("event_count"))
        .orderBy("minute")
    )
