"""Random wire payloads, parsed by Spark and by a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from telemetra.operators.parse import parse_gps_messages
from telemetra.schema import WIRE_NUMBERS, WIRE_TEXTS
from tests.golden import messages

MISSING = object()
TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")

# Field values made up for the test: text, numbers, quoted numbers, NaN, booleans, nulls.
text_values = st.one_of(st.text(max_size=12), st.integers(-10**6, 10**6), st.none(), st.just(MISSING))
number_values = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, width=64), st.integers(-10**9, 10**9),
    st.just(float("nan")), st.from_regex(r"\A-?[0-9]{1,3}\.[0-9]{1,2}\Z"), st.booleans(), st.none(),
    st.just(MISSING),
)
time_values = st.one_of(
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2090, 1, 1)).flatmap(
        lambda t: st.sampled_from([
            t.strftime("%Y-%m-%dT%H:%M:%S"), t.strftime("%Y-%m-%d %H:%M:%S.%f"), t.strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
            t.strftime("%Y-%m-%dT%H:%M:%S+01:30"), t.strftime("%Y-%m-%dT%H:%M:%S.%f-04:00"), t.strftime("%d/%m/%Y %H:%M"),
            t.strftime("%Y-%m-%dT%H"),
        ])),
    st.text(max_size=8), st.none(), st.just(MISSING),
)
payloads = st.fixed_dictionaries({
    **{f: text_values for f in ("vehicle_id", "delivery_id", "driver_name", "status")},
    **{f: number_values for f in WIRE_NUMBERS},
    "timestamp": time_values,
})


def _encode(p: dict) -> str:
    return json.dumps({k: v for k, v in p.items() if v is not MISSING})


def _expect_text(v):
    if v is MISSING or v is None:
        return None
    return str(v)


def _expect_number(v):
    if v is MISSING or v is None or isinstance(v, (bool, str)):
        return None
    return float(v)


def _expect_time(v):
    if not isinstance(v, str):
        return None
    m = TS.match(v)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s),
                        int((frac or ".0")[1:].ljust(6, "0")), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return (t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payloads, min_size=40, max_size=40))
def test_parse_matches_rules(spark, batch):
    from pyspark.sql import functions as F

    df = parse_gps_messages(messages(spark, [_encode(p) for p in batch]))
    got = {r["msg_offset"]: r for r in df.withColumn("t", F.unix_micros("event_time")).collect()}
    for i, p in enumerate(batch, start=1):
        row = got[i]
        for f in WIRE_TEXTS:
            if f != "timestamp":
                assert row[f] == _expect_text(p[f]), (f, p[f])
        for f in WIRE_NUMBERS:
            assert _same(row[f], _expect_number(p[f])), (f, p[f], row[f])
        assert row["timestamp"] == _expect_text(p["timestamp"])
        assert row["t"] == _expect_time(p["timestamp"]), p["timestamp"]


# Enriched-topic values made up for the test: numbers as JSON numbers or text, flags in many spellings.
live_numbers = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, min_value=-1e6, max_value=1e6), st.integers(-10**6, 10**6),
    st.just(float("nan")), st.from_regex(r"\A ?-?[0-9]{1,3}(\.[0-9]{1,2})? ?\Z"), st.sampled_from(["NaN", "soon", ""]),
    st.booleans(), st.none(), st.just(MISSING),
)
live_flags = st.one_of(
    st.booleans(), st.sampled_from(["true", "False", "TRUE", "Delayed", "On Schedule", "delayed", "maybe", ""]),
    st.integers(0, 1), st.none(), st.just(MISSING),
)
live_payloads = st.fixed_dictionaries({"speed": live_numbers, "eta_minutes": live_numbers, "delay_flag": live_flags,
                                       "vehicle_id": text_values})
DECIMAL = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def _expect_lenient_number(v):
    if v is MISSING or v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return None if isinstance(v, float) and math.isnan(v) else float(v)
    return float(v.strip()) if DECIMAL.match(v) else None


def _expect_flag(v):
    if isinstance(v, bool):
        return v
    if not isinstance(v, str):
        return None
    if v.lower() in ("true", "false"):
        return v.lower() == "true"
    return {"Delayed": True, "On Schedule": False}.get(v)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(live_payloads, min_size=40, max_size=40))
def test_live_coercion_matches_rules(spark, batch):
    from telemetra.operators.parse import parse_dashboard_messages

    got = {r["msg_offset"]: r for r in parse_dashboard_messages(messages(spark, [_encode(p) for p in batch])).collect()}
    for i, p in enumerate(batch, start=1):
        row = got[i]
        assert _same(row["speed"], _expect_lenient_number(p["speed"])), p["speed"]
        assert _same(row["eta_minutes"], _expect_lenient_number(p["eta_minutes"])), p["eta_minutes"]
        assert row["delay_flag"] == _expect_flag(p["delay_flag"]), p["delay_flag"]
        assert row["vehicle_id"] == _expect_text(p["vehicle_id"])
