"""Column-level helpers: strict and lenient JSON field coercion and time parsing."""

from telemetra.functions.coerce import (
    exact_text,
    is_json_object,
    lenient_double,
    lenient_flag,
    nan_to_null,
    strict_double,
)
from telemetra.functions.stats import exact_mean, percent, rounded_mean
from telemetra.functions.time import event_time_from_text

__all__ = [
    "event_time_from_text",
    "exact_mean",
    "exact_text",
    "is_json_object",
    "lenient_double",
    "lenient_flag",
    "nan_to_null",
    "percent",
    "rounded_mean",
    "strict_double",
]
