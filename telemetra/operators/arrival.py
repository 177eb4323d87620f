"""A model of how long deliveries still take, learned from the stored history.

The remaining time depends mostly on the delivery's status and on how long it has been
under way.  The model holds the median remaining time per status and step of elapsed
time.  A median gives the least mean absolute error, and unlike a tree ensemble it takes
one pass over the history and a table of a few hundred rows, which any later job can read.
Where too few events support a step, the status' median is used, then the overall one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra import defaults
from telemetra.operators.trips import minutes_between, with_trip_times
from telemetra.streaming.files import committed

# Events that a median must rest on.
LEAST_EVENTS = 30
# Steps of elapsed time per doubling, and the minutes below which all times are one step.
STEPS_PER_DOUBLING, FIRST_STEP_MINUTES = 2, 0.25


def _features() -> dict[str, Column]:
    """``stage``, the status without case, spaces and signs, and ``step``, the elapsed time on a log scale."""
    elapsed = F.greatest(minutes_between(F.col("started_at"), F.col("event_time")), F.lit(FIRST_STEP_MINUTES))
    return {
        "stage": F.regexp_replace(F.lower(F.coalesce("status", F.lit(""))), "[^a-z]+", ""),
        "step": F.floor(F.log2(elapsed) * STEPS_PER_DOUBLING).cast("int"),
    }


def train_arrival_model(history: DataFrame, least_events: int = LEAST_EVENTS) -> DataFrame:
    """Median ``minutes`` to arrival by ``stage`` and ``step``; a NULL key stands for all values.

    ``history`` has ``delivery_id``, ``event_time`` and ``status``.  Events from their
    delivery's arrival on, and deliveries that never arrived, teach nothing.
    """
    before = with_trip_times(history).filter(F.col("event_time") < F.col("delivered_at")).withColumns(_features())
    minutes = F.percentile_approx(minutes_between(F.col("event_time"), F.col("delivered_at")), 0.5, defaults.MEDIAN_ACCURACY)
    medians = before.rollup("stage", "step").agg(minutes.alias("minutes"), F.count(F.lit(1)).alias("events"))
    return medians.filter((F.col("events") >= least_events) | F.col("stage").isNull()).filter("minutes IS NOT NULL")


def kept_arrival_model(spark: SparkSession, history: DataFrame, path: str) -> DataFrame:
    """The model stored at ``path``, trained and stored first if there is none yet."""
    if not committed(spark, path):
        train_arrival_model(history).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def predict_arrivals(events: DataFrame, model: DataFrame) -> DataFrame:
    """``predicted_minutes`` to arrival of every trip event, and the ``actual_minutes`` where known.

    A prediction uses the event and its delivery's first event so far, nothing later.  With an
    empty model it is the event's own estimate ``eta_minutes``, or 0.  ``actual_minutes`` is
    NULL from the delivery's arrival on, and without one.
    """
    known = with_trip_times(events).withColumns(_features())
    by_step = model.filter("step IS NOT NULL").select("stage", "step", F.col("minutes").alias("_by_step"))
    by_stage = model.filter("step IS NULL AND stage IS NOT NULL").select("stage", F.col("minutes").alias("_by_stage"))
    overall = model.filter("stage IS NULL").select(F.max("minutes")).scalar()
    actual = F.when(F.col("event_time") < F.col("delivered_at"), minutes_between(F.col("event_time"), F.col("delivered_at")))
    return known.join(by_step, ["stage", "step"], "left").join(by_stage, "stage", "left").select(
        "msg_partition", "msg_offset", "delivery_id", "event_time",
        F.coalesce("_by_step", "_by_stage", overall, "eta_minutes", F.lit(0.0)).alias("predicted_minutes"),
        actual.alias("actual_minutes"),
    )
