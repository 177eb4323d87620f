"""The micro-batch manifest and the assignment of messages to batches.

The manifest holds, per batch and topic partition, the half-open offset range
[start_offset, end_offset) that the stream took.  Assigning a message to its
batch is a range join.  A range condition alone would make Spark compare
every message with every range of its partition (or send a whole partition to
one task), so the offset line is cut into fixed-size buckets: each range is
listed once per bucket it touches, and messages join on (partition, bucket)
by equality, then check the range.  Each bucket holds at most
``bucket_size`` offsets, so no join key is hot, and the listed ranges number
about (total offsets / bucket_size) + 2 per batch.  Spark broadcasts that
side when its measured size is under the broadcast threshold and falls back
to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.schema import batch_offsets_schema

# Width of an offset bucket in the range join.
OFFSET_BUCKET = 1 << 16


def read_batch_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest; rows repeated for one batch and partition are copies."""
    return (
        spark.read.schema(batch_offsets_schema()).parquet(path)
        .dropDuplicates(["batch_id", "msg_partition"])
    )


def assign_batches(
    messages: DataFrame,
    offsets: DataFrame,
    bucket_size: int = OFFSET_BUCKET,
    keep: tuple[str, ...] = ("batch_id",),
) -> DataFrame:
    """Add the batch columns ``keep`` of the range holding each message's offset.

    Messages outside every range are dropped; ranges of one partition never
    overlap, so each message matches at most one.
    """
    b = int(bucket_size)
    spans = (
        offsets.filter(F.col("end_offset") > F.col("start_offset"))
        .select(
            F.col("msg_partition").alias("_span_partition"),
            F.col("start_offset").alias("_span_start"),
            F.col("end_offset").alias("_span_end"),
            *[F.col(c) for c in keep],
            F.explode(
                F.sequence(
                    F.expr(f"start_offset div {b}"),
                    F.expr(f"(end_offset - 1) div {b}"),
                )
            ).alias("_span_bucket"),
        )
    )
    tagged = messages.withColumn("_msg_bucket", F.expr(f"msg_offset div {b}"))
    joined = tagged.join(
        spans,
        (tagged["msg_partition"] == spans["_span_partition"])
        & (tagged["_msg_bucket"] == spans["_span_bucket"])
        & (tagged["msg_offset"] >= spans["_span_start"])
        & (tagged["msg_offset"] < spans["_span_end"]),
        "inner",
    )
    return joined.drop("_msg_bucket", "_span_partition", "_span_start", "_span_end", "_span_bucket")
