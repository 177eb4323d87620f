"""Cleaning and enrichment of typed wire events.

The steps are stateless, so the same chain serves batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra import defaults
from telemetra.functions import nan_to_null
from telemetra.schema import ENRICHED_COLUMNS, WIRE_NUMBERS


def valid_coordinates(events: DataFrame) -> DataFrame:
    """Keep events with both coordinates present; no range check."""
    return events.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def valid_speed(events: DataFrame) -> DataFrame:
    """Keep events with a speed of at least zero; NULL and negative speeds go."""
    return events.filter(F.col("speed") >= 0)


def delay_flag(speed, delay_below: float = defaults.DELAY_SPEED_KMH):
    """True when the speed is under the delay threshold, false otherwise (never NULL)."""
    return F.coalesce(speed < F.lit(delay_below), F.lit(False))


def eta_minutes(speed, distance_km: float = defaults.ETA_DISTANCE_KM):
    """Minutes to cover the fixed distance at the current speed, 2 decimals.

    NULL at zero speed.  Spark rounds half up.
    """
    return F.when(speed > 0, F.round(F.lit(float(distance_km)) / speed * 60, 2))


def flag_delays(
    events: DataFrame,
    delay_below: float = defaults.DELAY_SPEED_KMH,
    delayed_label: str = defaults.DELAYED_LABEL,
    on_schedule_label: str = defaults.ON_SCHEDULE_LABEL,
) -> DataFrame:
    """Add the boolean ``delay_flag`` and its text ``delay_label``."""
    flag = delay_flag(F.col("speed"), delay_below)
    return events.withColumns({
        "delay_flag": flag,
        "delay_label": F.when(flag, F.lit(delayed_label)).otherwise(F.lit(on_schedule_label)),
    })


def add_eta(events: DataFrame, distance_km: float = defaults.ETA_DISTANCE_KM) -> DataFrame:
    """Add ``eta_minutes`` from speed and the fixed distance."""
    return events.withColumn("eta_minutes", eta_minutes(F.col("speed"), distance_km))


def tag_records(events: DataFrame, data_type: str = defaults.DATA_TYPE) -> DataFrame:
    """Add the constant ``data_type`` that tells consumers what the record is."""
    return events.withColumn("data_type", F.lit(data_type))


def normalize_types(events: DataFrame) -> DataFrame:
    """Coordinates, speed and ETA as doubles, the flag as a boolean.

    The chain already produces these types, so Catalyst removes the casts; the
    step guards inputs built elsewhere.
    """
    casts = {c: F.col(c).cast("double") for c in ("latitude", "longitude", "speed", "eta_minutes")}
    casts["delay_flag"] = F.col("delay_flag").cast("boolean")
    return events.withColumns({c: e for c, e in casts.items() if c in events.columns})


def enrich_events(
    parsed: DataFrame,
    delay_below: float = defaults.DELAY_SPEED_KMH,
    distance_km: float = defaults.ETA_DISTANCE_KM,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The full cleaning chain over typed wire events.

    NaN coordinates and speeds count as missing; rows without both
    coordinates or with a negative or missing speed are dropped; then the
    delay flag, the arrival estimate and the record tag are added.  Rows
    with odd ids, status text or times are kept.
    """
    cleaned = parsed.withColumns({c: nan_to_null(F.col(c)) for c in WIRE_NUMBERS})
    kept = valid_speed(valid_coordinates(cleaned))
    enriched = normalize_types(tag_records(add_eta(flag_delays(kept, delay_below), distance_km)))
    extra = [c for c in keep if c not in ENRICHED_COLUMNS]
    return enriched.select(*ENRICHED_COLUMNS, *extra)
