"""Plain-SQL statements of what the jobs compute, for DuckDB over the same tables.

They restate each result in SQL alone, over views named after the tables
(``gps_messages``, ``batch_offsets``, ``tracking_rows``,
``dashboard_messages``), so tests can compare every job with an independent
engine.  Rounding follows Spark's rule (half up on the shortest decimal form
of the double), and every time is returned as a UTC timestamp without zone, whatever the SQL
session's zone.
Results that SQL cannot state (approximate counts, reports, published JSON
text, open row ids) have no statement here.
"""

from __future__ import annotations


def _round(expr: str, digits: int) -> str:
    """Half-up rounding of a double's shortest decimal form, as Spark's round does."""
    x = f"({expr})"
    return (f"CASE WHEN (lower(CAST(({x}) AS VARCHAR)) = 'nan') OR isinf({x}) THEN {x} "
            f"ELSE CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 12)), {digits}) AS DOUBLE) END")


def _mean(col: str, digits: int) -> str:
    """Exact mean of the values' shortest decimal forms, rounded half up.

    Like Spark's decimal cast, the values are read from their shortest decimal
    text, and the sum is rounded with integer arithmetic in units of 1e-12.
    """
    dec = f"TRY_CAST(CAST({col} AS VARCHAR) AS DECIMAL(30, 12))"
    scaled = f"CAST(sum({dec}) * 1000000000000 AS HUGEINT)"
    n = f"count({col})"
    unit = 10 ** (12 - digits)
    exact = f"CAST((2 * {scaled} + {n} * {unit}) // (2 * {n} * {unit}) AS DOUBLE) / {10 ** digits}"
    return (f"CASE WHEN {n} = 0 THEN NULL WHEN count({dec}) <> {n} THEN {_round(f'avg({col})', digits)} "
            f"ELSE {exact} END")


_NUMBER_TYPES = "('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')"
_TIMESTAMP_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?"
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})$"
_DECIMAL_TEXT = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def _event_time(text: str) -> str:
    zoned = f"CASE WHEN regexp_matches({text}, '{_ZONE_SUFFIX}') THEN {text} ELSE {text} || 'Z' END"
    return (f"CASE WHEN regexp_full_match({text}, '{_TIMESTAMP_TEXT}') "
            f"THEN TRY_CAST({zoned} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END")


def _objects(table: str) -> str:
    """Distinct messages of a dump with their text and whether it is one JSON object."""
    return f"""
    SELECT msg_partition, msg_offset, msg_time AT TIME ZONE 'UTC' AS msg_time, value, v,
           CASE WHEN v IS NULL OR trim(v) = '' THEN false
                WHEN NOT json_valid(v) THEN false
                ELSE json_type(v) = 'OBJECT' AND starts_with(trim(v), '{{') AND ends_with(trim(v), '}}') END AS obj
    FROM (SELECT DISTINCT msg_partition, msg_offset, msg_time, value, decode(value) AS v FROM {table})
    """


def _text(field: str) -> str:
    return f"CASE WHEN obj THEN json_extract_string(v, '$.{field}') END"


def _strict_number(field: str) -> str:
    return (f"CASE WHEN obj AND json_type(v, '$.{field}') IN {_NUMBER_TYPES} "
            f"THEN CAST(json_extract(v, '$.{field}') AS DOUBLE) END")


def _lenient_number(field: str) -> str:
    text = f"json_extract_string(v, '$.{field}')"
    return f"""CASE WHEN NOT obj THEN NULL
        WHEN json_type(v, '$.{field}') IN {_NUMBER_TYPES}
             THEN CASE WHEN lower(CAST(CAST(json_extract(v, '$.{field}') AS DOUBLE) AS VARCHAR)) = 'nan' THEN NULL
                       ELSE CAST(json_extract(v, '$.{field}') AS DOUBLE) END
        WHEN json_type(v, '$.{field}') = 'VARCHAR' AND regexp_full_match({text}, '{_DECIMAL_TEXT}')
             THEN TRY_CAST(trim({text}, ' \t\n\r') AS DOUBLE) END"""


def _lenient_flag(field: str) -> str:
    text = f"json_extract_string(v, '$.{field}')"
    return f"""CASE WHEN NOT obj THEN NULL
        WHEN json_type(v, '$.{field}') = 'BOOLEAN' THEN CAST(json_extract(v, '$.{field}') AS BOOLEAN)
        WHEN json_type(v, '$.{field}') = 'VARCHAR' THEN
             CASE WHEN lower({text}) = 'true' THEN true WHEN lower({text}) = 'false' THEN false
                  WHEN {text} = 'Delayed' THEN true WHEN {text} = 'On Schedule' THEN false END END"""


PARSED_CTE = f"""
wire AS ({_objects('gps_messages')}),
parsed AS (
    SELECT msg_partition, msg_offset, msg_time,
           {_text('vehicle_id')} AS vehicle_id, {_text('delivery_id')} AS delivery_id,
           {_text('driver_name')} AS driver_name,
           {_strict_number('latitude')} AS latitude, {_strict_number('longitude')} AS longitude,
           {_strict_number('speed')} AS speed,
           {_text('status')} AS status, {_text('timestamp')} AS "timestamp",
           {_event_time(_text('timestamp'))} AS event_time,
           value
    FROM wire
)"""

ENRICHED_CTE = PARSED_CTE + f""",
cleaned AS (
    SELECT * REPLACE (
        CASE WHEN (lower(CAST((latitude) AS VARCHAR)) = 'nan') THEN NULL ELSE latitude END AS latitude,
        CASE WHEN (lower(CAST((longitude) AS VARCHAR)) = 'nan') THEN NULL ELSE longitude END AS longitude,
        CASE WHEN (lower(CAST((speed) AS VARCHAR)) = 'nan') THEN NULL ELSE speed END AS speed)
    FROM parsed
),
enriched AS (
    SELECT msg_partition, msg_offset, msg_time, vehicle_id, delivery_id, driver_name, latitude, longitude,
           speed, status, "timestamp", event_time,
           speed < 15 AS delay_flag,
           CASE WHEN speed < 15 THEN 'Delayed' ELSE 'On Schedule' END AS delay_label,
           CASE WHEN speed > 0 THEN {_round('25.0 / speed * 60', 2)} END AS eta_minutes,
           'gps_update' AS data_type,
           value
    FROM cleaned
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND speed >= 0
)"""

BATCHED_CTE = ENRICHED_CTE + """,
offsets AS (SELECT DISTINCT batch_id, msg_partition, start_offset, end_offset,
                   committed_at AT TIME ZONE 'UTC' AS committed_at FROM batch_offsets),
batched AS (
    SELECT o.batch_id, e.*
    FROM enriched e JOIN offsets o
      ON e.msg_partition = o.msg_partition AND e.msg_offset >= o.start_offset AND e.msg_offset < o.end_offset
)"""

LIVE_CTE = f"""
lwire AS ({_objects('dashboard_messages')}),
live_parsed AS (
    SELECT msg_partition, msg_offset, msg_time,
           {_text('vehicle_id')} AS vehicle_id, {_text('delivery_id')} AS delivery_id,
           {_text('driver_name')} AS driver_name,
           {_lenient_number('latitude')} AS latitude, {_lenient_number('longitude')} AS longitude,
           {_lenient_number('speed')} AS speed,
           {_text('status')} AS status, {_text('timestamp')} AS "timestamp",
           {_event_time(_text('timestamp'))} AS event_time,
           {_lenient_flag('delay_flag')} AS delay_flag,
           {_lenient_number('eta_minutes')} AS eta_minutes,
           {_text('data_type')} AS data_type
    FROM lwire
),
live AS (SELECT * FROM live_parsed WHERE speed IS NOT NULL)"""

TRACKING_CTE = f"""
distinct_history AS (
    SELECT row_id, batch_id, vehicle_id, delivery_id, driver_name, latitude, longitude, speed, status,
           "timestamp", delay_flag, eta_minutes
    FROM tracking_rows WHERE batch_id IS NULL
    UNION ALL
    SELECT min(row_id) AS row_id, batch_id, vehicle_id, delivery_id, driver_name, latitude, longitude, speed,
           status, "timestamp", delay_flag, eta_minutes
    FROM tracking_rows WHERE batch_id IS NOT NULL
    GROUP BY ALL
),
history_all AS (SELECT *, {_event_time('"timestamp"')} AS event_time FROM distinct_history),
history AS (
    SELECT * REPLACE (
        speed < 15 AS delay_flag,
        CASE WHEN speed > 0 THEN {_round('25.0 / speed * 60', 2)} END AS eta_minutes)
    FROM (SELECT * REPLACE (CASE WHEN lower(CAST(speed AS VARCHAR)) = 'nan' THEN NULL ELSE speed END AS speed)
          FROM history_all)
    WHERE speed IS NOT NULL
)"""

ENRICHED_SELECT = """msg_partition, msg_offset, msg_time, vehicle_id, delivery_id, driver_name, latitude,
    longitude, speed, status, "timestamp", event_time, delay_flag, delay_label, eta_minutes, data_type"""
LIVE_SELECT = """msg_partition, msg_offset, msg_time, vehicle_id, delivery_id, driver_name, latitude,
    longitude, speed, status, "timestamp", event_time, delay_flag, eta_minutes, data_type"""


def _fleet_summary_cols() -> str:
    return """count(*)::BIGINT AS total_events, avg(speed) AS average_speed, min(speed) AS min_speed,
    max(speed) AS max_speed, stddev_samp(speed) AS speed_stddev, avg(latitude) AS avg_latitude,
    avg(longitude) AS avg_longitude, min(latitude) AS min_latitude, max(latitude) AS max_latitude,
    min(longitude) AS min_longitude, max(longitude) AS max_longitude,
    count(DISTINCT status)::BIGINT AS unique_statuses, count(DISTINCT vehicle_id)::BIGINT AS unique_vehicles,
    count(DISTINCT delivery_id)::BIGINT AS unique_deliveries, count(DISTINCT driver_name)::BIGINT AS unique_drivers,
    avg(eta_minutes) AS avg_eta_minutes, min(eta_minutes) AS min_eta_minutes, max(eta_minutes) AS max_eta_minutes"""


def _spatial_cols() -> str:
    return f"""{_mean('latitude', 4)} AS center_latitude, {_mean('longitude', 4)} AS center_longitude,
    {_round('max(latitude) - min(latitude)', 4)} AS latitude_range,
    {_round('max(longitude) - min(longitude)', 4)} AS longitude_range,
    {_round('stddev_samp(latitude)', 4)} AS latitude_spread, {_round('stddev_samp(longitude)', 4)} AS longitude_spread"""


def _safety_cols() -> str:
    return f"""(count(*) FILTER (WHERE speed > 80))::BIGINT AS speeding_events,
    (count(*) FILTER (WHERE speed < 10))::BIGINT AS slow_events,
    {_mean('speed', 2)} AS overall_avg_speed, {_round('max(speed)', 2)} AS max_speed_observed,
    count(DISTINCT CASE WHEN speed > 100 THEN vehicle_id END)::BIGINT AS vehicles_exceeding_100kmh"""


def _status_breakdown(source: str, keys: str = "") -> str:
    return f"""SELECT {keys}status, count(*)::BIGINT AS count, {_mean('speed', 2)} AS avg_speed,
    {_mean('eta_minutes', 2)} AS avg_eta, {_mean('latitude', 4)} AS avg_latitude,
    {_mean('longitude', 4)} AS avg_longitude
    FROM {source} GROUP BY ALL ORDER BY {keys}count DESC, status NULLS FIRST"""


def _delay_metrics(source: str, keys: str = "") -> str:
    return f"""SELECT {keys}delay_flag, count(*)::BIGINT AS count, {_mean('speed', 2)} AS avg_speed,
    {_mean('eta_minutes', 2)} AS avg_eta, {_round('quantile_disc(speed, 0.5)', 2)} AS median_speed,
    {_round('quantile_disc(eta_minutes, 0.5)', 2)} AS median_eta
    FROM {source} GROUP BY ALL ORDER BY {keys}delay_flag"""


def _vehicle_performance(source: str, keys: str = "") -> str:
    return f"""SELECT {keys}vehicle_id, driver_name, count(*)::BIGINT AS total_updates,
    {_mean('speed', 2)} AS avg_speed, {_round('max(speed)', 2)} AS max_speed,
    {_round('min(speed)', 2)} AS min_speed,
    (count(*) FILTER (WHERE delay_flag))::BIGINT AS delayed_updates,
    (count(*) FILTER (WHERE NOT delay_flag))::BIGINT AS on_time_updates,
    {_mean('eta_minutes', 2)} AS avg_eta, {_mean('latitude', 4)} AS avg_latitude,
    {_mean('longitude', 4)} AS avg_longitude,
    {_round('(count(*) FILTER (WHERE delay_flag)) * 100.0 / count(*)', 2)} AS delay_percentage
    FROM {source} GROUP BY ALL ORDER BY {keys}total_updates DESC, vehicle_id NULLS FIRST, driver_name NULLS FIRST"""


def _hourly(source: str, keys: str = "") -> str:
    return f"""SELECT {keys}CAST(hour(event_time) AS INTEGER) AS hour_of_day,
    count(*)::BIGINT AS events, {_mean('speed', 2)} AS avg_speed,
    (count(*) FILTER (WHERE delay_flag))::BIGINT AS delays
    FROM {source} GROUP BY ALL ORDER BY {keys}hour_of_day NULLS FIRST"""


def _sequence(source: str, partition: str, order: str, cols: str) -> str:
    return f"""SELECT {cols},
        lag(status) OVER (PARTITION BY {partition} ORDER BY {order}) AS prev_status,
        lead(status) OVER (PARTITION BY {partition} ORDER BY {order}) AS next_status
    FROM {source}"""


def _transitions(sequence: str, keys: str = "") -> str:
    return f"""SELECT {keys}prev_status, status, count(*)::BIGINT AS transition_count
    FROM ({sequence}) WHERE prev_status IS NOT NULL
    GROUP BY ALL ORDER BY {keys}transition_count DESC, prev_status, status NULLS FIRST"""


_EVENT_ORDER = "event_time NULLS FIRST, msg_partition, msg_offset"
_SEQ_COLS = 'msg_partition, msg_offset, delivery_id, vehicle_id, "timestamp", event_time, status'


def _window_start(t: str, seconds: int) -> str:
    return f"(to_timestamp(floor(epoch({t}) / {seconds}) * {seconds}) AT TIME ZONE 'UTC')"


def _with(cte: str, body: str) -> str:
    return f"WITH {cte}\n{body}"


PARSE_GPS_MESSAGES_SQL = _with(PARSED_CTE, """SELECT msg_partition, msg_offset, msg_time, vehicle_id, delivery_id,
    driver_name, latitude, longitude, speed, status, "timestamp", event_time FROM parsed""")

VALIDATE_WIRE_EVENTS_SQL = _with(PARSED_CTE, """, marked AS (
    SELECT msg_partition, msg_offset, list_filter([
        CASE WHEN vehicle_id IS NULL THEN 'vehicle_id' END,
        CASE WHEN delivery_id IS NULL THEN 'delivery_id' END,
        CASE WHEN driver_name IS NULL THEN 'driver_name' END,
        CASE WHEN latitude IS NULL OR (lower(CAST((latitude) AS VARCHAR)) = 'nan') THEN 'latitude' END,
        CASE WHEN longitude IS NULL OR (lower(CAST((longitude) AS VARCHAR)) = 'nan') THEN 'longitude' END,
        CASE WHEN speed IS NULL OR (lower(CAST((speed) AS VARCHAR)) = 'nan') THEN 'speed' END,
        CASE WHEN status IS NULL THEN 'status' END,
        CASE WHEN event_time IS NULL THEN 'timestamp' END], lambda x: x IS NOT NULL) AS violations
    FROM parsed)
SELECT msg_partition, msg_offset, violations, len(violations) = 0 AS valid FROM marked""")

ENRICHED_EVENTS_SQL = _with(ENRICHED_CTE, f"SELECT {ENRICHED_SELECT} FROM enriched")

DEDUPE_ENRICHED_EVENTS_SQL = _with(ENRICHED_CTE, f""", ranked AS (
    SELECT *, row_number() OVER (PARTITION BY value ORDER BY msg_time, msg_partition, msg_offset) AS rn,
           count(*) OVER (PARTITION BY value) AS copies
    FROM enriched)
SELECT {ENRICHED_SELECT}, copies::BIGINT AS copies FROM ranked WHERE rn = 1""")

EVENT_TIME_PARTS_SQL = _with(ENRICHED_CTE, """SELECT msg_partition, msg_offset, event_time,
    CAST(hour(event_time) AS INTEGER) AS hour_of_day,
    CAST(dayofweek(event_time) + 1 AS INTEGER) AS day_of_week,
    strftime(event_time, '%Y-%m-%d') AS date
FROM enriched""")

FLEET_SUMMARY_SQL = _with(ENRICHED_CTE, f"SELECT {_fleet_summary_cols()} FROM enriched")
STATUS_BREAKDOWN_SQL = _with(ENRICHED_CTE, _status_breakdown("enriched"))
DELAY_METRICS_SQL = _with(ENRICHED_CTE, _delay_metrics("enriched"))
VEHICLE_PERFORMANCE_SQL = _with(ENRICHED_CTE, _vehicle_performance("enriched"))
SPATIAL_METRICS_SQL = _with(ENRICHED_CTE, f"SELECT {_spatial_cols()} FROM enriched")
SAFETY_METRICS_SQL = _with(ENRICHED_CTE, f"SELECT {_safety_cols()} FROM enriched")
HOURLY_METRICS_SQL = _with(ENRICHED_CTE, _hourly("enriched"))

STATUS_SEQUENCE_SQL = _with(ENRICHED_CTE, _sequence("enriched", "delivery_id", _EVENT_ORDER, _SEQ_COLS))
STATUS_TRANSITIONS_SQL = _with(
    ENRICHED_CTE, _transitions(_sequence("enriched", "delivery_id", _EVENT_ORDER, "status")))

DELIVERY_STATUS_LATEST_SQL = _with(ENRICHED_CTE, """, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY delivery_id
                                 ORDER BY event_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC) AS rn,
           count(*) OVER (PARTITION BY delivery_id) AS events
    FROM enriched WHERE delivery_id IS NOT NULL)
SELECT delivery_id, vehicle_id, status, event_time, latitude, longitude, speed, msg_partition, msg_offset,
       events::BIGINT AS events
FROM ranked WHERE rn = 1""")

EVENTS_PER_WINDOW_SQL = _with(ENRICHED_CTE, f"""SELECT
    {{'start': ws, 'end': ws + INTERVAL 5 MINUTE}} AS "window", count(*)::BIGINT AS delivery_count
FROM (SELECT {_window_start('event_time', 300)} AS ws FROM enriched WHERE event_time IS NOT NULL)
GROUP BY ws""")

BATCH_SUMMARIES_SQL = _with(BATCHED_CTE, f"""SELECT batch_id, {_fleet_summary_cols()}, {_spatial_cols()},
    {_safety_cols()} FROM batched GROUP BY batch_id""")
BATCH_STATUS_BREAKDOWN_SQL = _with(BATCHED_CTE, _status_breakdown("batched", "batch_id, "))
BATCH_DELAY_METRICS_SQL = _with(BATCHED_CTE, _delay_metrics("batched", "batch_id, "))
BATCH_VEHICLE_PERFORMANCE_SQL = _with(BATCHED_CTE, _vehicle_performance("batched", "batch_id, "))
BATCH_HOURLY_METRICS_SQL = _with(BATCHED_CTE, _hourly("batched", "batch_id, "))
BATCH_STATUS_TRANSITIONS_SQL = _with(BATCHED_CTE, _transitions(
    _sequence("batched", "batch_id, delivery_id", _EVENT_ORDER, "batch_id, status"), "batch_id, "))

_WATERMARK_CTE = BATCHED_CTE + f""",
batch_max AS (SELECT batch_id, max(event_time) AS bmax FROM batched GROUP BY batch_id),
marks AS (
    SELECT batch_id, max(bmax) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 10 MINUTE AS watermark
    FROM batch_max),
marked AS (
    SELECT b.*, m.watermark, {_window_start('b.event_time', 300)} + INTERVAL 5 MINUTE AS window_end,
           coalesce({_window_start('b.event_time', 300)} + INTERVAL 5 MINUTE <= m.watermark, false) AS late
    FROM batched b JOIN marks m USING (batch_id))"""

EVENTS_PER_WINDOW_WATERMARKED_SQL = _with(_WATERMARK_CTE, """SELECT
    {'start': window_end - INTERVAL 5 MINUTE, 'end': window_end} AS "window", count(*)::BIGINT AS delivery_count
FROM marked
WHERE event_time IS NOT NULL AND NOT late
  AND window_end <= (SELECT max(event_time) FROM batched) - INTERVAL 10 MINUTE
GROUP BY window_end""")

LATE_ARRIVALS_SQL = _with(_WATERMARK_CTE, """SELECT msg_partition, msg_offset, batch_id, event_time, msg_time,
    window_end, watermark
FROM marked WHERE event_time IS NOT NULL AND late""")

STORE_TRACKING_ROWS_SQL = _with(ENRICHED_CTE, """,
offsets AS (SELECT DISTINCT batch_id, msg_partition, start_offset, end_offset,
                   committed_at AT TIME ZONE 'UTC' AS committed_at FROM batch_offsets),
positions AS (
    SELECT *, coalesce(sum(end_offset - start_offset) OVER (ORDER BY batch_id, msg_partition
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - start_offset AS position_base
    FROM offsets),
fresh AS (
    SELECT o.batch_id, o.committed_at, o.position_base + e.msg_offset AS position, e.*
    FROM enriched e JOIN positions o
      ON e.msg_partition = o.msg_partition AND e.msg_offset >= o.start_offset AND e.msg_offset < o.end_offset
    WHERE o.batch_id NOT IN (SELECT batch_id FROM tracking_rows WHERE batch_id IS NOT NULL))
SELECT row_id, batch_id, vehicle_id, delivery_id, driver_name, latitude, longitude, speed, status, "timestamp",
       delay_flag, eta_minutes, inserted_at AT TIME ZONE 'UTC' AS inserted_at FROM tracking_rows
UNION ALL
SELECT CAST((SELECT coalesce(max(row_id), 0) FROM tracking_rows) + 1 + position AS BIGINT) AS row_id, batch_id,
       vehicle_id, delivery_id, driver_name, latitude, longitude, speed, status, "timestamp",
       coalesce(delay_flag, false) AS delay_flag, eta_minutes, committed_at AS inserted_at
FROM fresh""")

HISTORY_DUPLICATE_ROWS_SQL = """WITH keyed AS (
    SELECT row_id, batch_id, inserted_at AT TIME ZONE 'UTC' AS inserted_at,
           min(row_id) OVER (PARTITION BY batch_id, vehicle_id, delivery_id, driver_name, latitude, longitude,
                                          speed, status, "timestamp", delay_flag, eta_minutes) AS original_row_id
    FROM tracking_rows WHERE batch_id IS NOT NULL)
SELECT row_id, batch_id, original_row_id, inserted_at FROM keyed WHERE row_id <> original_row_id"""

HISTORY_VEHICLE_PERFORMANCE_SQL = _with(TRACKING_CTE, _vehicle_performance("history"))
HISTORY_HOURLY_METRICS_SQL = _with(TRACKING_CTE, _hourly("history"))
HISTORY_STATUS_TRANSITIONS_SQL = _with(TRACKING_CTE, _transitions(
    _sequence("history_all", "delivery_id", "event_time NULLS FIRST, row_id", "status")))

HISTORY_DELIVERY_STATUS_LATEST_SQL = _with(TRACKING_CTE, """, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY event_time DESC NULLS LAST, row_id DESC) AS rn,
           count(*) OVER (PARTITION BY delivery_id) AS events
    FROM history_all WHERE delivery_id IS NOT NULL)
SELECT delivery_id, vehicle_id, status, event_time, latitude, longitude, speed, row_id, batch_id,
       events::BIGINT AS events
FROM ranked WHERE rn = 1""")

BATCH_EVENTS_PER_WINDOW_SQL = _with(BATCHED_CTE, f"""SELECT batch_id,
    {{'start': ws, 'end': ws + INTERVAL 5 MINUTE}} AS "window", count(*)::BIGINT AS delivery_count
FROM (SELECT batch_id, {_window_start('event_time', 300)} AS ws FROM batched WHERE event_time IS NOT NULL)
GROUP BY batch_id, ws""")

MINUTE_TREND_STREAM_SQL = _with(ENRICHED_CTE, f"""SELECT {_window_start('event_time', 60)} AS minute,
    avg(speed) AS avg_speed, count(vehicle_id)::BIGINT AS event_count
FROM enriched WHERE event_time IS NOT NULL GROUP BY ALL ORDER BY minute""")

PARSE_DASHBOARD_MESSAGES_SQL = _with(LIVE_CTE, f"SELECT {LIVE_SELECT} FROM live_parsed")
RECENT_EVENTS_SQL = _with(LIVE_CTE, f"""SELECT {LIVE_SELECT} FROM live_parsed
ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC LIMIT 1000""")
LIVE_SNAPSHOT_SQL = _with(LIVE_CTE, f"""SELECT {LIVE_SELECT} FROM (
    SELECT * FROM live_parsed ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC LIMIT 1000)
WHERE speed IS NOT NULL""")
LIVE_SNAPSHOT_KPIS_SQL = _with(LIVE_CTE, f"""SELECT count(*)::BIGINT AS total_events,
    coalesce({_mean('speed', 2)}, 0.0) AS avg_speed, count(DISTINCT vehicle_id)::BIGINT AS active_vehicles
FROM (SELECT * FROM live_parsed ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC LIMIT 1000)
WHERE speed IS NOT NULL""")
LIVE_KPIS_SQL = _with(LIVE_CTE, f"""SELECT count(*)::BIGINT AS total_events,
    coalesce({_mean('speed', 2)}, 0.0) AS avg_speed, count(DISTINCT vehicle_id)::BIGINT AS active_vehicles
FROM live""")
DELAY_RATE_SQL = _with(LIVE_CTE, f"""SELECT (count(*) FILTER (WHERE delay_flag))::BIGINT AS delay_count,
    CASE WHEN count(delay_flag) > 0
         THEN {_round('(count(*) FILTER (WHERE delay_flag)) * 100.0 / count(*)', 1)} END AS delay_pct
FROM live""")
TOP_STATUS_SQL = _with(LIVE_CTE, """SELECT status AS top_status, count(*)::BIGINT AS status_count
FROM live WHERE status IS NOT NULL GROUP BY status ORDER BY status_count DESC, status LIMIT 1""")
STATUS_DISTRIBUTION_SQL = _with(LIVE_CTE, """SELECT status, count(*)::BIGINT AS count,
    count(*) * 100.0 / (SELECT count(*) FROM live WHERE status IS NOT NULL) AS pct
FROM live WHERE status IS NOT NULL GROUP BY status ORDER BY count DESC, status""")
DELAY_DISTRIBUTION_SQL = _with(LIVE_CTE, """SELECT CASE WHEN delay_flag THEN 'Delayed' ELSE 'On Time' END AS label,
    count(*)::BIGINT AS count, count(*) * 100.0 / (SELECT count(*) FROM live WHERE delay_flag IS NOT NULL) AS pct
FROM live WHERE delay_flag IS NOT NULL GROUP BY label ORDER BY count DESC, label""")
_VEHICLE_SPEEDS = f"""SELECT vehicle_id, {_mean('speed', 2)} AS avg_speed, {_round('max(speed)', 2)} AS max_speed,
    {_round('min(speed)', 2)} AS min_speed, (count(*) FILTER (WHERE delay_flag))::BIGINT AS delays
FROM live WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id"""
VEHICLE_SPEED_STATS_SQL = _with(LIVE_CTE, f"SELECT * EXCLUDE (delays) FROM ({_VEHICLE_SPEEDS})")
VEHICLE_SPEED_DELAYS_SQL = _with(LIVE_CTE, _VEHICLE_SPEEDS)
VEHICLE_TABLE_SQL = _with(LIVE_CTE, f"SELECT * FROM ({_VEHICLE_SPEEDS}) ORDER BY vehicle_id LIMIT 10")
SPEED_HISTOGRAM_SQL = _with(LIVE_CTE, f""", stats AS (
    SELECT min(speed) AS lo, max(speed) AS hi, {_mean('speed', 1)} AS mean, (max(speed) - min(speed)) / 20 AS w
    FROM live),
binned AS (
    SELECT CAST(CASE WHEN s.w > 0 THEN least(floor((l.speed - s.lo) / s.w) + 1, 20) ELSE 1 END AS INTEGER) AS bin
    FROM live l, stats s)
SELECT bin, s.lo + (bin - 1) * s.w AS bin_start, s.lo + bin * s.w AS bin_end, count(*)::BIGINT AS count,
       s.mean AS mean_speed
FROM binned, stats s GROUP BY bin, s.lo, s.w, s.mean ORDER BY bin""")
GEO_EXTENT_SQL = _with(LIVE_CTE, f"""SELECT {_mean('latitude', 4)} AS center_latitude,
    {_mean('longitude', 4)} AS center_longitude, {_round('max(latitude) - min(latitude)', 4)} AS latitude_range,
    {_round('max(longitude) - min(longitude)', 4)} AS longitude_range
FROM live WHERE latitude IS NOT NULL AND longitude IS NOT NULL""")
MAP_POINTS_SQL = _with(LIVE_CTE, """SELECT msg_partition, msg_offset, latitude, longitude, status, speed, vehicle_id,
    driver_name FROM live WHERE latitude IS NOT NULL AND longitude IS NOT NULL""")
LATEST_EVENTS_SQL = _with(LIVE_CTE, f"""SELECT * REPLACE ({_round('speed', 2)} AS speed,
    {_round('eta_minutes', 2)} AS eta_minutes)
FROM (SELECT {LIVE_SELECT} FROM live ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC LIMIT 20)
ORDER BY msg_time, msg_partition, msg_offset""")
MINUTE_TREND_SQL = _with(LIVE_CTE, f"""SELECT {_window_start('event_time', 60)} AS minute, avg(speed) AS avg_speed,
    count(vehicle_id)::BIGINT AS event_count
FROM live WHERE event_time IS NOT NULL GROUP BY ALL ORDER BY minute""")


def sql_statements() -> dict[str, str]:
    """Statement per result name."""
    return {
        "parse_gps_messages": PARSE_GPS_MESSAGES_SQL,
        "validate_wire_events": VALIDATE_WIRE_EVENTS_SQL,
        "enrich_gps_events": ENRICHED_EVENTS_SQL,
        "enrich_gps_stream": ENRICHED_EVENTS_SQL,
        "dedupe_enriched_events": DEDUPE_ENRICHED_EVENTS_SQL,
        "event_time_parts": EVENT_TIME_PARTS_SQL,
        "fleet_summary": FLEET_SUMMARY_SQL,
        "status_breakdown": STATUS_BREAKDOWN_SQL,
        "delay_metrics_exact": DELAY_METRICS_SQL,
        "vehicle_performance": VEHICLE_PERFORMANCE_SQL,
        "spatial_metrics": SPATIAL_METRICS_SQL,
        "safety_metrics": SAFETY_METRICS_SQL,
        "hourly_metrics": HOURLY_METRICS_SQL,
        "status_sequence": STATUS_SEQUENCE_SQL,
        "status_transitions": STATUS_TRANSITIONS_SQL,
        "delivery_status_latest": DELIVERY_STATUS_LATEST_SQL,
        "events_per_window": EVENTS_PER_WINDOW_SQL,
        "batch_summaries": BATCH_SUMMARIES_SQL,
        "batch_status_breakdown": BATCH_STATUS_BREAKDOWN_SQL,
        "batch_vehicle_performance": BATCH_VEHICLE_PERFORMANCE_SQL,
        "batch_hourly_metrics": BATCH_HOURLY_METRICS_SQL,
        "batch_status_transitions": BATCH_STATUS_TRANSITIONS_SQL,
        "events_per_window_watermarked": EVENTS_PER_WINDOW_WATERMARKED_SQL,
        "late_arrivals": LATE_ARRIVALS_SQL,
        "store_tracking_rows": STORE_TRACKING_ROWS_SQL,
        "history_duplicate_rows": HISTORY_DUPLICATE_ROWS_SQL,
        "history_delivery_status_latest": HISTORY_DELIVERY_STATUS_LATEST_SQL,
        "batch_events_per_window": BATCH_EVENTS_PER_WINDOW_SQL,
        "history_vehicle_performance": HISTORY_VEHICLE_PERFORMANCE_SQL,
        "history_hourly_metrics": HISTORY_HOURLY_METRICS_SQL,
        "history_status_transitions": HISTORY_STATUS_TRANSITIONS_SQL,
        "minute_trend_stream": MINUTE_TREND_STREAM_SQL,
        "parse_dashboard_messages": PARSE_DASHBOARD_MESSAGES_SQL,
        "recent_events": RECENT_EVENTS_SQL,
        "live_snapshot": LIVE_SNAPSHOT_SQL,
        "live_kpis": LIVE_KPIS_SQL,
        "live_snapshot_kpis": LIVE_SNAPSHOT_KPIS_SQL,
        "delay_rate": DELAY_RATE_SQL,
        "top_status": TOP_STATUS_SQL,
        "status_distribution": STATUS_DISTRIBUTION_SQL,
        "delay_distribution": DELAY_DISTRIBUTION_SQL,
        "vehicle_speed_stats": VEHICLE_SPEED_STATS_SQL,
        "vehicle_speed_delays": VEHICLE_SPEED_DELAYS_SQL,
        "vehicle_table": VEHICLE_TABLE_SQL,
        "speed_histogram": SPEED_HISTOGRAM_SQL,
        "geo_extent": GEO_EXTENT_SQL,
        "map_points": MAP_POINTS_SQL,
        "latest_events": LATEST_EVENTS_SQL,
        "minute_trend": MINUTE_TREND_SQL,
    }
