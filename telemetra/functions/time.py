"""Parsing of the wire timestamp text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: date, 'T' or one space, time, an optional
# fraction of up to six digits and an optional 'Z' or +HH:mm/-HH:mm offset.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
# An explicit zone at the end of the text.
ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def event_time_from_text(text: Column) -> Column:
    """Event time from wire text; text without an offset is read as UTC.

    Spark's own string-to-timestamp cast is lenient (it accepts a bare date
    or an hour alone), so the text must first match the accepted shape.
    Appending 'Z' to zone-less text makes the result independent of the
    session time zone.  Impossible dates give NULL.
    """
    zoned = F.when(text.rlike(ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TIMESTAMP_TEXT), F.try_to_timestamp(zoned))
