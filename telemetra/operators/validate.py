"""The strict eight-field rules of a wire event, checked per message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.schema import WIRE_FIELDS, WIRE_NUMBERS


def wire_violations(events: DataFrame) -> DataFrame:
    """Mark each parsed event with the fields that break the strict wire rules.

    All eight fields are required: text must be present, numbers present and
    not NaN, and the timestamp must parse.  ``violations`` lists the failing
    fields in wire order; ``valid`` is true when there are none.  Ranges and
    status values are not judged here.
    """
    checks = []
    for f in WIRE_FIELDS:
        if f in WIRE_NUMBERS:
            bad = F.col(f).isNull() | F.isnan(F.col(f))
        elif f == "timestamp":
            bad = F.col("event_time").isNull()
        else:
            bad = F.col(f).isNull()
        checks.append(F.when(bad, F.lit(f)))
    violations = F.array_compact(F.array(*checks))
    return events.withColumn("violations", violations).withColumn(
        "valid", F.size("violations") == 0
    )
