"""Parsing of raw and enriched topic messages, field by field."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from telemetra.functions import event_time_from_text
from telemetra.operators.parse import coerce_types, parse_dashboard_messages, parse_gps_messages
from telemetra.operators.validate import wire_violations
from tests.golden import messages

UTC = dt.timezone.utc


def _by_offset(df):
    return {r["msg_offset"]: r for r in df.collect()}


def test_wire_payload_cases(spark):
    # Deliberately damaged payloads, made up for the test.
    values = [
        '{"vehicle_id": "V", "latitude": 6.5, "longitude": 3, "speed": 5}',
        '{"vehicle_id": "V", "latitude": "6.5", "speed": 5}',
        '{"vehicle_id": 12, "latitude": NaN, "speed": "NaN"}',
        '{"vehicle_id": "V", "extra": {"note": "x"}, "speed": Infinity}',
        '[{"vehicle_id": "V", "latitude": 6.5}]',
        '{"vehicle_id": "V", "lat',
        "{}",
        "",
        None,
        '{"vehicle_id": "V"} trailing',
        '{"vehicle_id": " Émile ", "status": "In_Transit ", "speed": true}',
    ]
    got = _by_offset(parse_gps_messages(messages(spark, values)))
    assert len(got) == len(values)
    assert (got[1]["latitude"], got[1]["longitude"], got[1]["speed"]) == (6.5, 3.0, 5.0)
    assert got[2]["latitude"] is None and got[2]["speed"] == 5.0 and got[2]["vehicle_id"] == "V"
    assert got[3]["vehicle_id"] == "12" and math.isnan(got[3]["latitude"]) and got[3]["speed"] is None
    assert got[4]["speed"] is None and got[4]["vehicle_id"] == "V"
    for offset in (5, 6, 7, 8, 9, 10):
        assert all(got[offset][f] is None for f in ("vehicle_id", "latitude", "speed", "status")), offset
    assert got[11]["vehicle_id"] == " Émile " and got[11]["status"] == "In_Transit " and got[11]["speed"] is None


def test_timestamp_shapes(spark):
    cases = {
        "2024-01-01T08:00:00": dt.datetime(2024, 1, 1, 8, tzinfo=UTC),
        "2024-01-01 08:00:00.123456": dt.datetime(2024, 1, 1, 8, 0, 0, 123456, tzinfo=UTC),
        "2024-01-01T08:00:00Z": dt.datetime(2024, 1, 1, 8, tzinfo=UTC),
        "2024-01-01T08:00:00+01:00": dt.datetime(2024, 1, 1, 7, tzinfo=UTC),
        "2024-01-01T08:00:00.5-02:30": dt.datetime(2024, 1, 1, 10, 30, 0, 500000, tzinfo=UTC),
        "2024-01-01T08:00:00.1234567": None,
        "2024-01-01T08": None,
        "2024-01-01": None,
        "01/01/2024 08:00": None,
        "1704096000": None,
        "not-a-time": None,
        "2024-02-30T08:00:00": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["e"] for r in df.select("t", F.unix_micros(event_time_from_text(F.col("t"))).alias("e")).collect()}
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    for text, want in cases.items():
        expected = None if want is None else (want - epoch) // dt.timedelta(microseconds=1)
        assert got[text] == expected, text


def test_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-01-01T08:00:00",)], "t string")
    expr = F.unix_seconds(event_time_from_text(F.col("t")))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = df.select(expr).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == df.select(expr).first()[0] == 1704096000


def test_dashboard_lenient_fields(spark):
    # Loosely typed enriched messages, made up for the test.
    values = [
        '{"speed": 41.5, "latitude": " 6.5 ", "eta_minutes": "36.14", "delay_flag": true}',
        '{"speed": "NaN", "latitude": NaN, "eta_minutes": "soon", "delay_flag": "TRUE"}',
        '{"speed": "12", "delay_flag": "Delayed"}',
        '{"speed": 7, "delay_flag": "On Schedule"}',
        '{"speed": [1], "delay_flag": "maybe"}',
        '{"speed": 3, "delay_flag": "False"}',
        '{"speed": 3, "delay_flag": 1}',
        "not json",
    ]
    got = _by_offset(parse_dashboard_messages(messages(spark, values)))
    assert (got[1]["speed"], got[1]["latitude"], got[1]["eta_minutes"], got[1]["delay_flag"]) == (41.5, 6.5, 36.14, True)
    assert (got[2]["speed"], got[2]["latitude"], got[2]["eta_minutes"], got[2]["delay_flag"]) == (None, None, None, True)
    assert (got[3]["speed"], got[3]["delay_flag"]) == (12.0, True)
    assert (got[4]["speed"], got[4]["delay_flag"]) == (7.0, False)
    assert (got[5]["speed"], got[5]["delay_flag"]) == (None, None)
    assert got[6]["delay_flag"] is False
    assert got[7]["delay_flag"] is None
    assert all(got[8][c] is None for c in ("speed", "delay_flag", "vehicle_id", "data_type"))


def test_violations_in_wire_order(spark):
    # Payloads breaking the strict wire rules on purpose, made up for the test.
    values = [
        '{"vehicle_id": "V", "delivery_id": "D", "driver_name": "A", "latitude": 1, "longitude": 2, '
        '"speed": -5, "status": "odd", "timestamp": "2024-01-01T00:00:00"}',
        '{"vehicle_id": null, "latitude": NaN, "longitude": 2, "speed": "3", "status": "x", "timestamp": "junk"}',
        "[1, 2]",
    ]
    got = _by_offset(wire_violations(parse_gps_messages(messages(spark, values))))
    assert got[1]["violations"] == [] and got[1]["valid"] is True
    assert got[2]["violations"] == ["vehicle_id", "delivery_id", "driver_name", "latitude", "speed", "timestamp"]
    assert got[3]["violations"] == [
        "vehicle_id", "delivery_id", "driver_name", "latitude", "longitude", "speed", "status", "timestamp"]
    assert got[3]["valid"] is False


def test_coerce_types_on_text_columns(spark):
    # Text values made up for the test.
    df = spark.createDataFrame(
        [("41.5", " 7 ", "Delayed", "2024-01-01 08:00:00"), ("fast", None, "yes", "08:00")],
        "speed string, latitude string, delay_flag string, timestamp string")
    rows = coerce_types(df).collect()
    assert (rows[0]["speed"], rows[0]["latitude"], rows[0]["delay_flag"]) == (41.5, 7.0, True)
    assert rows[0]["event_time"] is not None
    assert (rows[1]["speed"], rows[1]["latitude"], rows[1]["delay_flag"], rows[1]["event_time"]) == (None, None, None, None)
