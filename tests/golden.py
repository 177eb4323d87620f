"""Hand-made GPS events covering the boundaries of every rule.

All names, ids and positions are made up for the tests.  Times are on
2024-01-01 UTC.  Message offsets equal the event numbers and broker times
follow the event numbers, so arrival order is event order.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from telemetra.schema import topic_dump_schema

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 1, 1, tzinfo=UTC)

# event, vehicle, delivery, driver, latitude, longitude, speed, status, time of day
GOLDEN = [
    (1, "V1", "D1", "Ada", 6.50, 3.30, 50, "in_transit", "08:00:00"),
    (2, "V1", "D1", "Ada", 6.52, 3.32, 10, "delayed", "08:04:59.999999"),
    (3, "V1", "D1", "Ada", 6.54, 3.34, 15, "arriving", "08:05:00"),
    (4, "V1", "D1", "Ada", 6.56, 3.36, 0, "delivered", "09:00:00"),
    (5, "V2", "D2", "Bola", 6.60, 3.40, 80, "in_transit", "08:00:30"),
    (6, "V2", "D2", "Bola", 6.62, 3.42, 100, "in_transit", "08:01:00"),
    (7, "V2", "D3", "Chi", 6.64, 3.44, 120, "in_transit", "09:30:00"),
    (8, "V3", "D4", "Dayo", None, 3.30, 40, "in_transit", "08:10:00"),
    (9, "V3", "D4", "Dayo", 6.50, None, 40, "in_transit", "08:11:00"),
    (10, "V3", "D4", "Dayo", 6.50, 3.30, -1, "in_transit", "08:12:00"),
    (11, "V3", "D4", "Dayo", 6.50, 3.30, None, "in_transit", "08:13:00"),
    (12, "V3", "D4", "Dayo", 6.46, 3.22, 25, "in_transit", "07:50:00"),
]
KEPT = [1, 2, 3, 4, 5, 6, 7, 12]


def payload(row) -> dict:
    event, vehicle, delivery, driver, lat, lon, speed, status, tod = row
    return {
        "vehicle_id": vehicle, "delivery_id": delivery, "driver_name": driver, "latitude": lat,
        "longitude": lon, "speed": speed, "status": status, "timestamp": f"2024-01-01T{tod}",
    }


def message_rows(values, partition: int = 0, first_offset: int = 1):
    """Topic-dump rows for raw values (text or bytes), offsets from ``first_offset``."""
    rows = []
    for i, value in enumerate(values):
        offset = first_offset + i
        if isinstance(value, str):
            value = value.encode("utf-8")
        rows.append((partition, offset, BASE + dt.timedelta(hours=10, seconds=offset), value))
    return rows


def messages(spark: SparkSession, values, partition: int = 0, first_offset: int = 1) -> DataFrame:
    return spark.createDataFrame(message_rows(values, partition, first_offset), topic_dump_schema())


def golden_messages(spark: SparkSession, events=None) -> DataFrame:
    """The golden events as raw topic messages, offset = event number."""
    picked = [r for r in GOLDEN if events is None or r[0] in events]
    rows = []
    for r in picked:
        rows.extend(message_rows([json.dumps(payload(r))], first_offset=r[0]))
    return spark.createDataFrame(rows, topic_dump_schema())
