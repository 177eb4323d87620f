"""All events summed up as map tiles, so that a map can show the whole fleet's data at any zoom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Zoom levels from the whole region to single streets.
FIRST_ZOOM, LAST_ZOOM = 8, 16
# Web maps end at this latitude.
MOST_LATITUDE = 85.05


def map_tiles(events: DataFrame, first_zoom: int = FIRST_ZOOM, last_zoom: int = LAST_ZOOM) -> DataFrame:
    """Per zoom level and web-map tile: events, vehicles, mean speed, delays and the most frequent status.

    Events are first summed per finest tile, vehicle and status.  Every coarser tile is a
    sum of those rows, so the events themselves are read and shuffled once.  Events beyond
    ``MOST_LATITUDE`` or outside -180 (inclusive) to 180 degrees lie on no tile.
    """
    side = 2.0**last_zoom
    latitude = F.radians("latitude")
    placed = events.filter(
        F.col("latitude").between(-MOST_LATITUDE, MOST_LATITUDE) & (F.col("longitude") >= -180) & (F.col("longitude") < 180)
    ).withColumns({
        "x": F.floor((F.col("longitude") + 180) / 360 * side).cast("int"),
        "y": F.floor((1 - F.asinh(F.tan(latitude)) / F.pi()) / 2 * side).cast("int"),
    })
    finest = placed.groupBy("x", "y", "vehicle_id", "status").agg(
        F.count(F.lit(1)).alias("events"), F.sum("speed").alias("speeds"), F.count_if("delay_flag").alias("delayed_events")
    )
    levels = finest.withColumn("zoom", F.explode(F.sequence(F.lit(first_zoom), F.lit(last_zoom)))).withColumns({
        c: F.expr(f"shiftright({c}, {last_zoom} - zoom)") for c in ("x", "y")
    })
    tile = ["zoom", "x", "y"]
    # One more step per status keeps its counts for the most frequent one.
    by_status = levels.groupBy(*tile, "status").agg(F.sum("events").alias("n"))
    top = F.min(F.when(F.col("status").isNotNull(), F.struct((-F.col("n")).alias("fewer"), "status")))
    tops = by_status.groupBy(*tile).agg(top.alias("top"))
    sums = levels.groupBy(*tile).agg(
        F.sum("events").alias("events"), F.count_distinct("vehicle_id").alias("vehicles"),
        (F.sum("speeds") / F.sum("events")).alias("avg_speed"), F.sum("delayed_events").alias("delayed_events"),
    )
    return sums.join(tops, tile).select(*tile, "events", "vehicles", "avg_speed", "delayed_events", F.col("top.status").alias("top_status"))
