"""Column sets and schemas of the wire event, the enriched event and the
stored tracking row."""

from pyspark.sql import types as T

# Message identity and broker time carried by every topic message.
MESSAGE_KEY = ["msg_partition", "msg_offset"]
MESSAGE_COLUMNS = ["msg_partition", "msg_offset", "msg_time"]

# The eight fields of a wire event, in the order they are sent.
WIRE_FIELDS = [
    "vehicle_id", "delivery_id", "driver_name", "latitude",
    "longitude", "speed", "status", "timestamp",
]
WIRE_NUMBERS = ["latitude", "longitude", "speed"]
WIRE_TEXTS = [f for f in WIRE_FIELDS if f not in WIRE_NUMBERS]

# The eleven fields of a published enriched event.
PUBLISHED_FIELDS = WIRE_FIELDS + ["delay_flag", "eta_minutes", "data_type"]

# The ten event columns of a stored tracking row.
STORED_FIELDS = WIRE_FIELDS + ["delay_flag", "eta_minutes"]

PARSED_COLUMNS = MESSAGE_COLUMNS + WIRE_FIELDS + ["event_time"]
ENRICHED_COLUMNS = PARSED_COLUMNS + ["delay_flag", "delay_label", "eta_minutes", "data_type"]
LIVE_COLUMNS = PARSED_COLUMNS + ["delay_flag", "eta_minutes", "data_type"]
TRACKING_COLUMNS = ["row_id", "batch_id"] + STORED_FIELDS + ["inserted_at"]


def wire_schema() -> T.StructType:
    """Fixed wire schema: text fields as strings, coordinates and speed as doubles."""
    return T.StructType([
        T.StructField(f, T.DoubleType() if f in WIRE_NUMBERS else T.StringType(), True)
        for f in WIRE_FIELDS
    ])


def enriched_wire_schema() -> T.StructType:
    """Explicit schema of the enriched topic as the live view reads it.

    Numbers and the flag are declared as text so that each value can be
    coerced on its own: the enriched topic carries numbers both as JSON
    numbers and as quoted text, and the flag as booleans or labels.
    """
    return T.StructType([T.StructField(f, T.StringType(), True) for f in PUBLISHED_FIELDS])


def topic_dump_schema() -> T.StructType:
    """Schema of a stored dump of topic messages."""
    return T.StructType([
        T.StructField("msg_partition", T.IntegerType(), True),
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("msg_time", T.TimestampType(), True),
        T.StructField("value", T.BinaryType(), True),
    ])


def batch_offsets_schema() -> T.StructType:
    """Schema of the micro-batch manifest: offsets taken per batch and partition."""
    return T.StructType([
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("msg_partition", T.IntegerType(), True),
        T.StructField("start_offset", T.LongType(), True),
        T.StructField("end_offset", T.LongType(), True),
        T.StructField("committed_at", T.TimestampType(), True),
    ])


def tracking_schema() -> T.StructType:
    """Schema of the stored tracking history."""
    text = T.StringType()
    num = T.DoubleType()
    types = {
        "row_id": T.LongType(), "batch_id": T.LongType(), "latitude": num, "longitude": num,
        "speed": num, "delay_flag": T.BooleanType(), "eta_minutes": num,
        "inserted_at": T.TimestampType(),
    }
    return T.StructType([T.StructField(c, types.get(c, text), True) for c in TRACKING_COLUMNS])

# Columns of the table that holds all live metrics of one snapshot.
LIVE_METRIC_COLUMNS = (
    "metric", "delay_count", "delay_pct", "top_status", "status_count", "status", "label", "count", "pct",
    "vehicle_id", "avg_speed", "max_speed", "min_speed", "delays", "bin", "bin_start", "bin_end", "mean_speed",
    "center_latitude", "center_longitude", "latitude_range", "longitude_range", "msg_partition", "msg_offset",
    "msg_time", "delivery_id", "driver_name", "latitude", "longitude", "speed", "timestamp", "event_time",
    "delay_flag", "eta_minutes", "data_type", "minute", "event_count",
)
