"""The stored tracking history: copies, distinct events, appending batches.

All stored rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from telemetra.plans import jobs
from telemetra.schema import tracking_schema
from telemetra.streaming import replay

T0 = dt.datetime(2024, 1, 1, 12)
NAN = float("nan")


def _row(row_id, batch_id, speed, status="in_transit", delivery="D1", ts="2024-01-01T08:00:00", eta=None):
    return (row_id, batch_id, "V1", delivery, "Ada", 6.5, 3.3, speed, status, ts, False, eta,
            T0 + dt.timedelta(seconds=row_id))


def _rows(spark, rows):
    return spark.createDataFrame(rows, tracking_schema())


def test_a_failing_append_fails_the_run(spark, scratch):
    spark.range(4).withColumnRenamed("id", "batch_id").withColumn("x", F.lit(1)).write.partitionBy("batch_id").parquet(f"{scratch}/staged")

    def sink(batch, batch_id):
        if batch_id == 2:
            raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        replay.append_batches(spark, f"{scratch}/staged", sink)


def test_stored_history_is_whole_and_stays_so(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    once = sorted(map(str, jobs.store_tracking_rows(spark, folder).collect()))
    assert sorted(map(str, jobs.store_tracking_rows(spark, folder).collect())) == once
    given = set(map(str, jobs.tracking(spark, folder).collect()))
    kept = jobs.batched_events(spark, folder).join(jobs.tracking(spark, folder).select("batch_id"), "batch_id", "left_anti").count()
    assert given < set(once) and len(once) == len(given) + kept


def test_write_history_without_copies(spark, scratch):
    from telemetra.plans.jobs import write_history_without_copies

    source = f"{scratch}/history"
    _rows(spark, [_row(1, 7, 10.0), _row(2, 7, 10.0), _row(3, None, 10.0)]).write.parquet(source)
    cleaned = write_history_without_copies(spark, source, f"{scratch}/cleaned")
    assert sorted(r["row_id"] for r in cleaned.collect()) == [1, 3]
    assert spark.read.parquet(source).count() == 3
