"""Jobs over a folder of tables: one function of (spark, folder) per result.

The folder holds ``gps_messages`` (raw topic dump), ``batch_offsets``
(micro-batch manifest), ``tracking_rows`` (stored history) and
``dashboard_messages`` (enriched topic dump) as Parquet.  Each function
returns a DataFrame; the jobs that produce outputs (tables, topics, reports,
snapshots) write them under the session's shared checkpoint folder first and
return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import arrival as arrival_ops
from telemetra.operators import audit as audit_ops
from telemetra.operators import dedupe as dedupe_ops
from telemetra.operators import history as history_ops
from telemetra.operators import live as live_ops
from telemetra.operators import metrics as metric_ops
from telemetra.operators import load as load_ops
from telemetra.operators import recover as recover_ops
from telemetra.operators import sequence as sequence_ops
from telemetra.operators import tiles as tile_ops
from telemetra.operators import timeline as timeline_ops
from telemetra.operators import trips as trip_ops
from telemetra.operators import validate as validate_ops
from telemetra.operators import windows as window_ops
from telemetra.operators.enrich import enrich_events
from telemetra.operators.parse import parse_dashboard_messages as parse_live
from telemetra.operators.parse import parse_gps_messages as parse_wire
from telemetra.plans.report import metrics_report as build_report
from telemetra.plans.report import write_report
from telemetra.schema import ENRICHED_COLUMNS, LIVE_COLUMNS, LIVE_METRIC_COLUMNS, MESSAGE_KEY, TRACKING_COLUMNS, tracking_schema
from telemetra.session import job_dir, prepare_session, table_path
from telemetra.sources import (
    assign_batches,
    distinct_rows,
    read_batch_offsets,
    read_topic_dump,
    read_topic_dump_stream,
    read_tracking_rows,
)
from telemetra.streaming import jobs as stream_jobs
from telemetra.streaming import replay
from telemetra.streaming.files import batch_folders, committed, make_folder
from telemetra.streaming.sinks import HistorySink, topic_sink

BATCH = ["batch_id"]

# Event columns behind each grouped section.
STATUS_COLUMNS = ("status", "speed", "eta_minutes", "latitude", "longitude")
DELAY_COLUMNS = ("delay_flag", "speed", "eta_minutes")
VEHICLE_COLUMNS = ("vehicle_id", "driver_name", "speed", "delay_flag", "eta_minutes", "latitude", "longitude")
HOUR_COLUMNS = ("event_time", "speed", "delay_flag")
TRIP_COLUMNS = ("delivery_id", "event_time", "status")

# Closed event-time windows as the stream writes them, and the partitions of its state.
CLOSED_WINDOWS = "window struct<start:timestamp,end:timestamp>, delivery_count bigint"
WINDOW_PARTITIONS = 4
# What the window count needs of each enriched event, and the parts in which it gets them.
TIMED_MESSAGES = "msg_partition int, msg_offset bigint, event_time timestamp"
WINDOW_FEEDS = 8


# Inputs -------------------------------------------------------------------

def raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of the raw event topic dump, copies included."""
    prepare_session(spark)
    return read_topic_dump(spark, table_path(folder, "gps_messages"))


def streamed_messages(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A topic dump read as a stream, be it one Parquet file or a folder of them."""
    prepare_session(spark)
    # A stream takes a single file only by a pattern; this one matches just the table's name.
    return read_topic_dump_stream(spark, table_path(folder, f"{{{table}}}"))


def parsed_events(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed wire events, one per distinct message."""
    return distinct_rows(parse_wire(raw_messages(spark, folder), keep=keep))


def one_per_message(events: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """Distinct events, cut down to the ``columns`` that the caller needs, if named.

    Only these and the message's identity are shuffled.
    """
    return distinct_rows(events.select(*MESSAGE_KEY, *columns) if columns else events)


def enriched_events(spark: SparkSession, folder: str, *columns: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Enriched events of the whole raw topic dump, one per distinct message."""
    return one_per_message(enrich_events(parse_wire(raw_messages(spark, folder), keep=keep), keep=keep), columns)


def batched_events(spark: SparkSession, folder: str, *columns: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Enriched events with the id of the micro-batch that carried them."""
    offsets = read_batch_offsets(spark, table_path(folder, "batch_offsets"))
    tagged = assign_batches(raw_messages(spark, folder), offsets, keep=("batch_id",))
    carried = ("batch_id",) + keep
    columns = ("batch_id", *columns) if columns else ()
    return one_per_message(enrich_events(parse_wire(tagged, keep=carried), keep=carried), columns)


def live_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events of the enriched topic dump, one per message."""
    prepare_session(spark)
    dump = read_topic_dump(spark, table_path(folder, "dashboard_messages"))
    return distinct_rows(parse_live(dump))


def live_view(spark: SparkSession, folder: str) -> DataFrame:
    """Live events (with a speed) of the enriched topic dump."""
    return live_ops.live_events(live_messages(spark, folder))


def tracking(spark: SparkSession, folder: str) -> DataFrame:
    """The stored tracking history."""
    prepare_session(spark)
    return read_tracking_rows(spark, table_path(folder, "tracking_rows"))


def materialized(spark: SparkSession, df: DataFrame, folder: str, job: str, name: str) -> DataFrame:
    """Write an input that several steps of a job read, and read it back.

    The steps then share one computation, and the written table cuts the
    lineage, so a lost executor never sends the job back to the raw topic.
    """
    path = f"{job_dir(spark, job, folder)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Parsing, validation and enrichment ---------------------------------------

def parse_gps_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed wire events, one per distinct raw message."""
    return parsed_events(spark, folder)


def validate_wire_events(spark: SparkSession, folder: str) -> DataFrame:
    """Mark every raw message with the strict wire rules it breaks.

    One pass writes a table partitioned by ``valid``: ``valid=true`` is the
    clean table of typed events, ``valid=false`` the quarantine, which keeps
    each message's raw value next to its violations.  The verdict is read
    back from both.
    """
    marked = validate_ops.wire_violations(parsed_events(spark, folder, keep=("value",)))
    out = f"{job_dir(spark, 'validate_wire_events', folder)}/checked"
    marked.withColumn("value", F.when(~F.col("valid"), F.col("value"))).write.mode("overwrite").partitionBy(
        "valid").parquet(out)
    written = "msg_partition int, msg_offset bigint, violations array<string>, valid boolean"
    return spark.read.schema(written).parquet(out)


def enrich_gps_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and enrich all raw events and write the enriched table (overwrite)."""
    out = f"{job_dir(spark, 'enrich_gps_events', folder)}/enriched"
    enriched_events(spark, folder).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*ENRICHED_COLUMNS)


def recover_dropped_events(spark: SparkSession, folder: str) -> DataFrame:
    """Win back events that cleaning dropped and write them beside the enriched table, in its form."""
    out = f"{job_dir(spark, 'recover_dropped_events', folder)}/recovered"
    known = enriched_events(spark, folder, "delivery_id", "event_time", "latitude", "longitude")
    recover_ops.recover_events(raw_messages(spark, folder), known).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*ENRICHED_COLUMNS, "interpolated")


def enrich_gps_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the raw topic read as a stream into a Parquet folder; return its content."""
    out = job_dir(spark, "enrich_gps_stream", folder)
    messages = streamed_messages(spark, folder, "gps_messages")
    stream_jobs.await_all(stream_jobs.enrich_stream(messages, f"{out}/enriched", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/enriched").select(*ENRICHED_COLUMNS)


def dedupe_enriched_events(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched events with producer retries removed, first arrival kept."""
    return dedupe_ops.first_arrivals(enriched_events(spark, folder, keep=("value",)))


def event_time_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Hour of day, day of week and date of every enriched event, in UTC."""
    return metric_ops.event_time_parts(enriched_events(spark, folder, "event_time"))


# Report sections over all enriched events ---------------------------------

def fleet_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row fleet summary: counts, speeds, position bounds, distinct entities, ETAs."""
    return metric_ops.fleet_summary(enriched_events(spark, folder))


def approx_fleet_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The fleet summary with HyperLogLog++ distinct counts, for very large inputs."""
    return metric_ops.fleet_summary(enriched_events(spark, folder), approximate=True)


def status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per status: events, mean speed, ETA and position, most frequent first."""
    return metric_ops.status_breakdown(enriched_events(spark, folder, *STATUS_COLUMNS))


def delay_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Delayed against on-schedule events, with approximate lower medians."""
    return metric_ops.delay_metrics(enriched_events(spark, folder, *DELAY_COLUMNS))


def delay_metrics_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Delayed against on-schedule events, with exact lower medians."""
    return metric_ops.delay_metrics(enriched_events(spark, folder, *DELAY_COLUMNS), exact=True)


def vehicle_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle and driver: updates, speeds, delays and delay percentage."""
    return metric_ops.vehicle_performance(enriched_events(spark, folder, *VEHICLE_COLUMNS))


def spatial_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One-row spatial spread: centre, range and spread of the coordinates."""
    return metric_ops.spatial_metrics(enriched_events(spark, folder, "latitude", "longitude"))


def safety_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One-row safety summary: speeding and slow events, speeds, vehicles over 100 km/h."""
    return metric_ops.safety_metrics(enriched_events(spark, folder, "speed", "vehicle_id"))


def hourly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of day, pooling dates: events, mean speed and delays."""
    return metric_ops.hourly_metrics(enriched_events(spark, folder, *HOUR_COLUMNS))


def status_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with the previous and next status of its delivery."""
    return sequence_ops.status_sequence(enriched_events(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often each status follows another within a delivery."""
    return sequence_ops.status_transitions(enriched_events(spark, folder))


def delivery_status_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest status, position and time of every delivery."""
    return sequence_ops.delivery_status_latest(enriched_events(spark, folder))


def events_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Events per tumbling five-minute event-time window."""
    return window_ops.events_per_window(enriched_events(spark, folder, "event_time"))


def delivery_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery as a trip: start, end, duration, distance, delays and time of delivery."""
    return trip_ops.delivery_trips(enriched_events(spark, folder, *TRIP_COLUMNS, "latitude", "longitude", "delay_flag"))


def delay_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """When, where and for how long each delivery was held up on its way."""
    columns = (*TRIP_COLUMNS, "vehicle_id", "latitude", "longitude", "delay_flag")
    return trip_ops.delay_episodes(enriched_events(spark, folder, *columns))


def fleet_load(spark: SparkSession, folder: str) -> DataFrame:
    """How many deliveries and vehicles are on the road at every moment."""
    return load_ops.fleet_load(enriched_events(spark, folder, "vehicle_id", "delivery_id", "event_time"))


def map_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """All events as map tiles at every zoom level."""
    columns = ("latitude", "longitude", "vehicle_id", "status", "speed", "delay_flag")
    return tile_ops.map_tiles(enriched_events(spark, folder, *columns))


def eta_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated against real arrival times, per status."""
    events = materialized(spark, enriched_events(spark, folder, *TRIP_COLUMNS, "eta_minutes"), folder, "eta_accuracy", "events")
    estimates = materialized(spark, trip_ops.arrival_estimates(events), folder, "eta_accuracy", "estimates")
    return trip_ops.eta_accuracy(estimates)


def predict_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Remaining minutes of every event's delivery, predicted from the stored history.

    The trained model stays in the job's folder, and a later run of the same job reads it.
    """
    history = history_ops.distinct_history(tracking(spark, folder))
    model = arrival_ops.kept_arrival_model(spark, history, f"{job_dir(spark, 'predict_arrival', folder)}/model")
    return arrival_ops.predict_arrivals(enriched_events(spark, folder, *TRIP_COLUMNS, "eta_minutes"), model)


def metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """The eight-section report over all enriched events, as one row."""
    events = materialized(spark, enriched_events(spark, folder), folder, "metrics_report", "enriched")
    return build_report(events)


# Per micro-batch ------------------------------------------------------------

def batch_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch: the fleet summary, spatial spread and safety figures."""
    return metric_ops.batch_summaries(batched_events(spark, folder), BATCH)


def batch_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch: the status breakdown."""
    return metric_ops.status_breakdown(batched_events(spark, folder, *STATUS_COLUMNS), BATCH)


def batch_delay_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch: the delay comparison with approximate medians."""
    return metric_ops.delay_metrics(batched_events(spark, folder, *DELAY_COLUMNS), BATCH)


def batch_vehicle_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch: vehicle and driver performance."""
    return metric_ops.vehicle_performance(batched_events(spark, folder, *VEHICLE_COLUMNS), BATCH)


def batch_hourly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch: events, mean speed and delays per hour of day."""
    return metric_ops.hourly_metrics(batched_events(spark, folder, *HOUR_COLUMNS), BATCH)


def batch_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch: status transitions between events of that batch only."""
    return sequence_ops.status_transitions(batched_events(spark, folder), BATCH)


def batch_events_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute window counts per micro-batch: how late data spreads windows over batches."""
    return window_ops.events_per_window(batched_events(spark, folder, "event_time"), by=BATCH)


def batch_message_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch: messages missing from the dump, unreadable, dropped by a cleaning rule, or kept."""
    offsets = read_batch_offsets(spark, table_path(folder, "batch_offsets"))
    parsed = parse_wire(assign_batches(raw_messages(spark, folder), offsets), keep=("batch_id",))
    return audit_ops.batch_message_audit(parsed, offsets)


def batch_metrics_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One report per non-empty micro-batch, saved as one JSON document per batch.

    All batches are computed together by the same grouped aggregations, and
    written partitioned by batch id.
    """
    events = materialized(spark, batched_events(spark, folder), folder, "batch_metrics_reports", "batched")
    out = f"{job_dir(spark, 'batch_metrics_reports', folder)}/reports"
    write_report(build_report(events, BATCH), out, BATCH, mode="overwrite")
    return written_reports(spark, out)


def written_reports(spark: SparkSession, root: str) -> DataFrame:
    """``batch_id`` and ``report`` of all batches under ``root``, which may be none."""
    if not batch_folders(spark, root):
        return spark.createDataFrame([], "batch_id bigint, report string")
    return spark.read.text(root).select(F.col("batch_id").cast("long"), F.col("value").alias("report"))


def events_per_window_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Closed five-minute windows, as a watermarked stream over the recorded micro-batches writes them.

    One stream enriches the topic.  A second one counts its events in the order of the recorded
    batches, many at a time, and drops each as late by the watermark its own batch began with.
    Each window is written once, when it closes.  A rerun goes on from the checkpoints.
    """
    out = job_dir(spark, "events_per_window_watermarked", folder)
    messages = streamed_messages(spark, folder, "gps_messages")
    stream_jobs.await_all(stream_jobs.enrich_stream(messages, f"{out}/enriched", f"{out}/enriching", dedupe=False))
    events = spark.read.schema(TIMED_MESSAGES).parquet(f"{out}/enriched").dropDuplicates(MESSAGE_KEY)
    batched = assign_batches(events, read_batch_offsets(spark, table_path(folder, "batch_offsets")))
    marks = window_ops.batch_groups(window_ops.batch_watermarks(batched), WINDOW_FEEDS)
    replay.stage_batches(
        batched.join(marks, "batch_id").select("event_time", "watermark", F.col("group").alias("batch_id")), f"{out}/staged")
    make_folder(spark, f"{out}/arrived")
    # Only the few open windows are state, so the stream runs with few partitions.
    small = prepare_session(spark.newSession())
    small.conf.set("spark.sql.shuffle.partitions", WINDOW_PARTITIONS)

    def start():
        arriving = small.readStream.schema("event_time timestamp, watermark timestamp").parquet(f"{out}/arrived/*")
        return stream_jobs.windowed_counts_stream(arriving, f"{out}/windows", f"{out}/checkpoint", trigger="0 seconds")

    replay.feed_stream(spark, f"{out}/staged", f"{out}/arrived", start)
    return spark.read.schema(CLOSED_WINDOWS).parquet(f"{out}/windows")


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Events the watermarked window count drops as late over the recorded batches."""
    events = materialized(spark, batched_events(spark, folder), folder, "late_arrivals", "batched")
    return window_ops.late_arrivals(events)


# Stored history -------------------------------------------------------------

def history_delivery_status_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest stored status, position and time of every delivery, copies counted once."""
    return history_ops.history_delivery_latest(tracking(spark, folder))


def history_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the tracking history that a replayed batch stored again."""
    return history_ops.history_duplicate_rows(tracking(spark, folder))


def write_history_without_copies(spark: SparkSession, history_path: str, target_path: str) -> DataFrame:
    """Write the tracking history without the copies replayed batches stored.

    Parquet tables drop rows by rewriting, so the cleaned history goes to
    ``target_path``; the source is left as it is.  Returns the written table.
    """
    prepare_session(spark)
    rows = read_tracking_rows(spark, history_path)
    history_ops.remove_duplicate_rows(rows, history_ops.history_duplicate_rows(rows)).write.mode(
        "errorifexists").parquet(target_path)
    return spark.read.parquet(target_path)


def history_vehicle_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle and driver performance over the deduplicated tracking history."""
    return metric_ops.vehicle_performance(history_ops.history_events(tracking(spark, folder)))


def history_hourly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Events, mean speed and delays per hour over the deduplicated tracking history."""
    return metric_ops.hourly_metrics(history_ops.history_events(tracking(spark, folder)))


def history_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Complete status transition counts over the deduplicated tracking history."""
    events = history_ops.distinct_history(tracking(spark, folder))
    seq = sequence_ops.with_neighbours(
        events, ["delivery_id"], "event_time", ["row_id"], "status", "prev_status", "next_status"
    )
    return sequence_ops.count_transitions(seq)


def rebuild_tracking_history(spark: SparkSession, folder: str) -> DataFrame:
    """One complete history from the stored rows and both topics, written as a new table."""
    out = f"{job_dir(spark, 'rebuild_tracking_history', folder)}/history"
    merged = history_ops.merge_histories(tracking(spark, folder), enriched_events(spark, folder), live_messages(spark, folder))
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def store_tracking_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append every recorded micro-batch that the history doesn't hold yet; return the whole history.

    The given history is copied into the job's table first, and stays as it is.  A rerun
    adds only rows that are still missing.
    """
    out = job_dir(spark, "store_tracking_rows", folder)
    existing = tracking(spark, folder)
    offsets = history_ops.offset_positions(read_batch_offsets(spark, table_path(folder, "batch_offsets")))
    tagged = assign_batches(raw_messages(spark, folder), offsets, keep=("batch_id", "_position_base", "committed_at"))
    tagged = tagged.withColumn("_position", F.col("_position_base") + F.col("msg_offset"))
    carried = ("batch_id", "_position", "committed_at")
    events = distinct_rows(enrich_events(parse_wire(tagged, keep=carried), keep=carried))
    replay.stage_batches(history_ops.unstored_events(existing, events), f"{out}/staged")
    # The given rows may belong to very many batches, so they stay together; new ones get a folder per batch.
    if not committed(spark, f"{out}/given"):
        existing.write.mode("overwrite").parquet(f"{out}/given")
    replay.append_batches(spark, f"{out}/staged", HistorySink(path=f"{out}/appended"))
    given = spark.read.schema(tracking_schema()).parquet(f"{out}/given")
    return given.unionByName(stored_batches(spark, f"{out}/appended")).select(*TRACKING_COLUMNS)


def stored_batches(spark: SparkSession, root: str) -> DataFrame:
    """History rows that the history sink appended under ``root``, which may be none."""
    if not batch_folders(spark, root):
        return spark.createDataFrame([], tracking_schema())
    return spark.read.schema(tracking_schema()).parquet(root)


# Streams --------------------------------------------------------------------

def publish_enriched_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish enriched events as JSON messages (offline: a JSON-lines folder); return them."""
    out = job_dir(spark, "publish_enriched_events", folder)
    messages = streamed_messages(spark, folder, "gps_messages")
    events = stream_jobs.enriched_stream(messages)
    stream_jobs.await_all(topic_sink(events, f"{out}/checkpoint", path=f"{out}/topic"))
    return spark.read.schema("msg_partition int, msg_offset bigint, value string").json(f"{out}/topic")


def fleet_stream_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Run the enriched stream into all four sinks; return rows delivered per sink and batch."""
    out = job_dir(spark, "fleet_stream_fan_out", folder)
    messages = streamed_messages(spark, folder, "gps_messages")
    stream_jobs.await_all(stream_jobs.fan_out(messages, out))
    rows = F.count(F.lit(1)).alias("rows")
    history = stored_batches(spark, f"{out}/history").groupBy("batch_id").agg(rows)
    topic = spark.read.schema("value string").json(f"{out}/topic").agg(rows)
    reports = written_reports(spark, f"{out}/reports").groupBy("batch_id").agg(rows)
    return (
        history.select(F.lit("history").alias("sink"), "batch_id", "rows")
        .unionByName(topic.select(F.lit("topic").alias("sink"), F.lit(None).cast("long").alias("batch_id"), "rows"))
        .unionByName(reports.select(F.lit("reports").alias("sink"), "batch_id", "rows"))
    )


def minute_trend_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute trend of the raw topic read as a stream; return its final state."""
    out = job_dir(spark, "minute_trend_stream", folder)
    messages = streamed_messages(spark, folder, "gps_messages")
    trend = stream_jobs.minute_trend_updates(stream_jobs.enriched_stream(messages))
    stream_jobs.await_all(stream_jobs.aggregate_updates_stream(trend, f"{out}/updates", f"{out}/checkpoint"))
    return stream_jobs.latest_state(spark, f"{out}/updates", ["minute"]).select("minute", "avg_speed", "event_count")


def run_live_view(spark: SparkSession, folder: str) -> str:
    """Run the live view over the enriched topic to its end; return the folder of its snapshots and metrics."""
    out = job_dir(spark, "live_snapshot", folder)
    messages = streamed_messages(spark, folder, "dashboard_messages")
    stream_jobs.await_all(stream_jobs.live_snapshot_stream(messages, out, f"{out}/checkpoint", trigger=None))
    return out


def live_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Run the live view over the enriched topic read as a stream; return the final live events."""
    out = run_live_view(spark, folder)
    return live_ops.live_events(stream_jobs.latest_snapshot(spark, out)).select(*LIVE_COLUMNS)


def live_snapshot_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline numbers of the live view as the running stream last stored them (last thousand events)."""
    out = run_live_view(spark, folder)
    return stream_jobs.latest_metric(spark, out, "live_kpis")


def live_snapshot_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """All other live metrics as the running stream stored them with its last snapshot, in one table."""
    out = run_live_view(spark, folder)
    names = [name for name in stream_jobs.LIVE_METRICS if name != "live_kpis"]
    return stream_jobs.latest_metrics(spark, out, names).select(*LIVE_METRIC_COLUMNS)


def live_view_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """What the live view's headline tiles showed after each recorded micro-batch."""
    offsets = read_batch_offsets(spark, table_path(folder, "dashboard_offsets"))
    messages = assign_batches(live_messages(spark, folder), offsets)
    save = lambda frame, name: materialized(spark, frame, folder, "live_view_timeline", name)
    return timeline_ops.live_view_timeline(messages, offsets, save)


# Live view over the whole enriched topic -----------------------------------

def parse_dashboard_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed live events of the enriched topic, each field coerced on its own."""
    return live_messages(spark, folder)


def recent_events(spark: SparkSession, folder: str) -> DataFrame:
    """The thousand most recent messages of the enriched topic by arrival."""
    return live_ops.recent_events(live_messages(spark, folder))


def live_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Live events, mean speed and active vehicles."""
    return live_ops.live_kpis(live_view(spark, folder))


def delay_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Delayed live events and their share."""
    return live_ops.delay_rate(live_view(spark, folder))


def top_status(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent live status and its count."""
    return live_ops.top_status(live_view(spark, folder))


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each live status."""
    return live_ops.status_distribution(live_view(spark, folder))


def delay_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of delayed and on-time live events."""
    return live_ops.delay_distribution(live_view(spark, folder))


def vehicle_speed_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle: mean, top and lowest live speed."""
    return live_ops.vehicle_speed_stats(live_view(spark, folder))


def vehicle_speed_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle: live speed statistics and delayed events."""
    return live_ops.vehicle_speed_delays(live_view(spark, folder))


def vehicle_table(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten vehicles by id with their speeds and delays."""
    return live_ops.vehicle_table(live_view(spark, folder))


def speed_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Live speeds in twenty equal-width bins, with the mean speed."""
    return live_ops.speed_histogram(live_view(spark, folder))


def geo_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Mean live position and coordinate ranges."""
    return live_ops.geo_extent(live_view(spark, folder))


def map_points(spark: SparkSession, folder: str) -> DataFrame:
    """One map point per positioned live event."""
    return live_ops.map_points(live_view(spark, folder))


def latest_events(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most recent live events, oldest first, rounded for display."""
    return live_ops.latest_events(live_view(spark, folder))


def minute_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute of event time: mean live speed and events reporting a vehicle."""
    return live_ops.minute_trend(live_view(spark, folder))
