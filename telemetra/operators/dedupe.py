"""Removal of producer retries: the same payload sent again at a new offset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.schema import ENRICHED_COLUMNS


def first_arrivals(events: DataFrame) -> DataFrame:
    """One event per distinct raw payload: the first to arrive, and the number of copies.

    Payloads are compared byte for byte (``value``), so a change of spacing or
    key order makes a different payload.  "First" is the least (broker time,
    partition, offset).  The minimum over a struct is a partial aggregation,
    so a payload repeated very many times is combined on the map side.
    """
    rest = [c for c in ENRICHED_COLUMNS if c not in ("msg_time", "msg_partition", "msg_offset")]
    first = F.min(F.struct("msg_time", "msg_partition", "msg_offset", *rest)).alias("_first")
    return (
        events.groupBy("value")
        .agg(first, F.count(F.lit(1)).alias("copies"))
        .select(*[F.col(f"_first.{c}").alias(c) for c in ENRICHED_COLUMNS], "copies")
    )
