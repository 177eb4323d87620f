"""Topic messages, from a stored dump or from a live Kafka topic.

A message has an identity (partition, offset), a broker time and a binary
JSON value.  Dumps may hold the same message more than once; readers of
dumps keep one copy per identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.schema import topic_dump_schema


def read_topic_dump(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Read a Parquet dump of topic messages with its fixed schema.

    Parsing runs right after the scan, so the scan's splits set its parallelism.
    ``partitions`` spreads a dump stored in too few splits.
    """
    dump = spark.read.schema(topic_dump_schema()).parquet(path)
    return dump.repartition(partitions) if partitions else dump


def distinct_rows(events: DataFrame) -> DataFrame:
    """One row per message identity, for rows derived from dump messages.

    Copies of a message are identical rows, so everything derived from them
    row by row (parsed fields, enrichment) is identical too.  Removing copies
    after parsing and cleaning lets the parse run at scan parallelism, drops
    unusable rows before the shuffle, and shuffles typed columns instead of
    raw payloads.
    """
    return events.distinct()


def read_topic_dump_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of a dump folder as topic messages.

    Each new file is picked up once; ``max_files_per_trigger`` bounds the
    size of a micro-batch.
    """
    reader = spark.readStream.schema(topic_dump_schema())
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic and expose messages in the dump's columns.

    Needs the Spark Kafka connector on the classpath.  The broker timestamp
    is renamed to ``msg_time`` because the payload has its own ``timestamp``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("value"),
    )


def read_enriched_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    options: dict | None = None,
) -> DataFrame:
    """Subscribe to the enriched topic and coerce its messages into live events."""
    from telemetra.operators.parse import parse_dashboard_messages

    return parse_dashboard_messages(
        read_kafka_stream(spark, bootstrap_servers, topic, starting_offsets, options=options)
    )
