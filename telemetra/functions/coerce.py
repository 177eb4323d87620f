"""Coercion of JSON field values into typed columns.

All helpers return Spark column expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number text, optionally signed, with an optional exponent and
# surrounding whitespace.  Group 1 is the number itself.
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# A JSON number and nothing else.
NUMBER_TEXT = r"^-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?$"
# Levels of nesting inside an object's members that are read when a value is looked up in its text.
NESTED_LEVELS = 4

# Strings that mean true or false in the enriched topic's delay flag,
# compared after lower-casing, and the two labels compared exactly.
FLAG_TRUE_TEXT = "true"
FLAG_FALSE_TEXT = "false"


def is_json_object(text: Column) -> Column:
    """True when the text starts and ends like one JSON object.

    Spark's JSON reader stops after the first complete value, so trailing
    text after an object would otherwise go unnoticed.
    """
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    return trimmed.startswith("{") & trimmed.endswith("}")


def _member_pattern(field: str) -> str:
    """Matches an object up to the value of its own member ``field``, and captures a scalar or string value.

    Members before it are skipped whole, so equal keys inside nested values don't count.
    """
    text = r'"(?:[^"\\]++|\\.)*+"'
    inner = rf'(?:[^{{}}\[\]"]++|{text})'
    for _ in range(NESTED_LEVELS):
        inner = rf"(?:[^{{}}\[\]\"]++|{text}|[\[{{]{inner}*+[\]}}])"
    value = rf'(?:{text}|[\[{{]{inner}*+[\]}}]|[^,{{}}\[\]"]++)'
    return rf'^\s*+\{{(?:\s*+{text}\s*+:\s*+{value}\s*+,)*?\s*+"{field}"\s*+:\s*+({text}|[^\s,{{}}\[\]"]++)'


def member_text(raw: Column, field: str) -> Column:
    """A top-level member's value as written in the JSON text, with its quotes if any; empty if there is none."""
    return F.regexp_extract(raw, _member_pattern(field), 1)


def exact_text(parsed: Column, raw: Column, field: str) -> Column:
    """A text field as sent; a JSON number keeps its own text, trailing zeros included.

    ``from_json`` writes numbers anew (``1.50`` becomes ``1.5``), so the rare values that look
    like one are taken from the raw text.
    """
    written = member_text(raw, field)
    return F.when(parsed.rlike(NUMBER_TEXT), F.when(written.rlike(NUMBER_TEXT), written).otherwise(parsed)).otherwise(parsed)


def strict_double(parsed: Column, raw: Column, field: str) -> Column:
    """A JSON number or the bare NaN token as a double; anything else NULL.

    ``from_json`` already gives NULL for quoted numbers and other types, but
    reads the quoted strings ``"NaN"`` and ``"Infinity"`` as non-finite
    doubles.  Those rare values are checked against the raw text: a quoted
    value for the key means NULL.  Infinity is not a JSON number, so it is
    NULL too.
    """
    infinite = F.abs(parsed) == F.lit(float("inf"))
    return (
        F.when(infinite, F.lit(None).cast("double"))
        .when(F.isnan(parsed), F.when(~member_text(raw, field).startswith('"'), parsed))
        .otherwise(parsed)
    )


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, passes through."""
    return F.nanvl(c, F.lit(None).cast("double"))


def lenient_double(text: Column) -> Column:
    """Decimal text, with surrounding spaces allowed, as a double; else NULL.

    Used where a field may carry a JSON number or a quoted number: the field is
    read as text, which holds the number's own text in both cases.  NaN, other
    words, booleans and nested values give NULL.
    """
    number = F.regexp_extract(text, DECIMAL_TEXT, 1)
    return F.when(text.rlike(DECIMAL_TEXT), number.try_cast("double"))


def lenient_flag(text: Column, true_label: str, false_label: str) -> Column:
    """JSON true/false, the words true/false in any case, or the two labels."""
    low = F.lower(text)
    return (
        F.when(low == FLAG_TRUE_TEXT, F.lit(True))
        .when(low == FLAG_FALSE_TEXT, F.lit(False))
        .when(text == true_label, F.lit(True))
        .when(text == false_label, F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )
