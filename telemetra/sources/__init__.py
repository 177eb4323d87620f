"""Readers of topic dumps, live topics, the micro-batch manifest and the tracking history."""

from telemetra.sources.batches import assign_batches, read_batch_offsets
from telemetra.sources.topics import (
    distinct_rows,
    read_enriched_stream,
    read_kafka_stream,
    read_topic_dump,
    read_topic_dump_stream,
)
from telemetra.sources.tracking import read_tracking_rows

__all__ = [
    "assign_batches",
    "distinct_rows",
    "read_batch_offsets",
    "read_enriched_stream",
    "read_kafka_stream",
    "read_topic_dump",
    "read_topic_dump_stream",
    "read_tracking_rows",
]
