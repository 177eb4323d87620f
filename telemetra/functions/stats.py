"""Aggregate helpers with exact tie handling for rounded means."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used to average values exactly before rounding.
MEAN_DECIMAL = "decimal(30,12)"


def exact_mean(c: str) -> Column:
    """Mean of a double column, computed in decimal when every value fits.

    A double sum drifts by a few units in the last binary place, which decides
    the outcome when the exact mean lies on a rounding tie (41.57 and 41.58 have
    the mean 41.575).  Averaging the values' decimal forms keeps the mean exact.
    Values a decimal cannot hold (NaN, infinities, huge numbers) fall back to the
    double mean, so none is ever left out.
    """
    x = F.col(c)
    d = x.try_cast(MEAN_DECIMAL)
    return F.when(F.count(d) == F.count(x), F.avg(d).cast("double")).otherwise(F.avg(x))


def rounded_mean(c: str, digits: int) -> Column:
    """Exact mean rounded half up to ``digits`` decimals."""
    return F.round(exact_mean(c), digits)


def percent(part: Column, whole: Column) -> Column:
    """part / whole * 100, computed as part * 100 / whole so that short ratios stay exact."""
    return part * 100.0 / whole
