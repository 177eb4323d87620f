"""Turning topic messages into typed events.

Both parsers keep the message identity and broker time and work the same on
batch and streaming DataFrames.  Each JSON value is parsed once with
``from_json`` and flattened through ``inline``, so the parse is not repeated
for every later predicate on its fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra import defaults
from telemetra.functions import (
    event_time_from_text,
    exact_text,
    is_json_object,
    lenient_double,
    lenient_flag,
    strict_double,
)
from telemetra.schema import (
    LIVE_COLUMNS,
    MESSAGE_COLUMNS,
    PARSED_COLUMNS,
    PUBLISHED_FIELDS,
    WIRE_FIELDS,
    WIRE_NUMBERS,
    enriched_wire_schema,
    wire_schema,
)


# Member of the element put after each payload.
END_MARK = "_end"


def _parsed_struct(messages: DataFrame, schema, keep: list[str]) -> DataFrame:
    text = F.col("value").cast("string")
    # Read as an array before an end mark, anything but one complete object shows: two
    # objects give an element too many, and text that closes or breaks the array hides the
    # mark.  The mark holds the text's hash, so no text can bring its own.
    mark = F.xxhash64(text)
    listed = F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":'), mark.cast("string"), F.lit("}]"))
    marked = T.StructType([*schema.fields, T.StructField(END_MARK, T.LongType())])
    parsed = F.when(is_json_object(text), F.from_json(listed, T.ArrayType(marked), {"allowSingleQuotes": "false"}))
    carried = [F.col(c) for c in keep] + [text.alias("_raw"), mark.alias("_mark")]
    # The whole parsed struct passes through inline(array(...)) and fields are
    # taken from it afterwards.  Taking fields of from_json directly lets the
    # optimizer split it into one narrower parse per field, and predicates on
    # the fields would each copy the parse again.
    flat = messages.select(F.inline(F.array(F.struct(*carried, parsed.alias("_json")))))
    single = (F.size("_json") == 2) & (F.get("_json", F.lit(1)).getField(END_MARK) == F.col("_mark"))
    return flat.select(*keep, "_raw", *[F.when(single, F.col("_json")[0].getField(f.name)).alias(f.name) for f in schema.fields])


def parse_gps_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed wire events from raw topic messages, one row per input message.

    Text fields are taken as sent; coordinates and speed must be JSON numbers
    (or the NaN token); a value that is not one JSON object gives NULL in all
    eight fields.  ``event_time`` is the parsed ``timestamp``.  Extra input
    columns named in ``keep`` are carried along.
    """
    carried = MESSAGE_COLUMNS + [c for c in keep if c not in MESSAGE_COLUMNS]
    flat = _parsed_struct(messages, wire_schema(), carried)
    typed = flat.select(
        *[F.col(c) for c in carried],
        *[
            (strict_double if f in WIRE_NUMBERS else exact_text)(F.col(f), F.col("_raw"), f).alias(f)
            for f in WIRE_FIELDS
        ],
        event_time_from_text(F.col("timestamp")).alias("event_time"),
    )
    extra = [c for c in carried if c not in MESSAGE_COLUMNS]
    return typed.select(*PARSED_COLUMNS, *extra)


def parse_dashboard_messages(
    messages: DataFrame,
    delayed_label: str = defaults.DELAYED_LABEL,
    on_schedule_label: str = defaults.ON_SCHEDULE_LABEL,
) -> DataFrame:
    """Typed live events from enriched-topic messages, each field coerced alone.

    Numbers may be JSON numbers or quoted decimal text; the delay flag may be
    a boolean, the words true/false in any case, or the two delay labels.
    Anything else is NULL for that field only.
    """
    flat = _parsed_struct(messages, enriched_wire_schema(), MESSAGE_COLUMNS)
    numbers = set(WIRE_NUMBERS) | {"eta_minutes"}
    cols = {}
    for f in PUBLISHED_FIELDS:
        if f in numbers:
            cols[f] = lenient_double(F.col(f))
        elif f == "delay_flag":
            cols[f] = lenient_flag(F.col(f), delayed_label, on_schedule_label)
        else:
            cols[f] = exact_text(F.col(f), F.col("_raw"), f)
    cols["event_time"] = event_time_from_text(F.col("timestamp"))
    return flat.select(*MESSAGE_COLUMNS, *[cols[c].alias(c) for c in LIVE_COLUMNS if c not in MESSAGE_COLUMNS])


def coerce_types(
    events: DataFrame,
    delayed_label: str = defaults.DELAYED_LABEL,
    on_schedule_label: str = defaults.ON_SCHEDULE_LABEL,
) -> DataFrame:
    """Coerce text columns of live events, each value on its own.

    Numbers become doubles (NULL when not decimal text), the flag a boolean
    (true/false in any case or one of the two labels) and ``timestamp`` gives
    ``event_time``.  Columns that are absent are skipped.
    """
    cols = {}
    for c in ("latitude", "longitude", "speed", "eta_minutes"):
        if c in events.columns:
            cols[c] = lenient_double(F.col(c).cast("string"))
    if "delay_flag" in events.columns:
        cols["delay_flag"] = lenient_flag(F.col("delay_flag").cast("string"), delayed_label, on_schedule_label)
    if "timestamp" in events.columns:
        cols["event_time"] = event_time_from_text(F.col("timestamp"))
    return events.withColumns(cols)
