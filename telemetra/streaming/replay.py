"""Recorded micro-batches, stored once and then processed one after another.

The manifest says which messages each micro-batch took.  Their rows are written to one
folder per batch, from which they can be appended to a table or fed to a stream exactly as
they once arrived.  Both can stop at any moment: a new run goes on where the last one ended.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from telemetra.streaming.files import batch_folders, committed, move_folder

# Batches appended at the same time; each is a small job of its own.
PARALLEL_APPENDS = 4


def stage_batches(rows: DataFrame, folder: str) -> None:
    """Write rows to ``<folder>/batch_id=<n>``, unless an earlier run already did.

    Rows are dealt out by batch; adaptive execution splits a very large one over several files.
    """
    if not committed(rows.sparkSession, folder):
        rows.hint("rebalance", "batch_id").write.mode("overwrite").partitionBy("batch_id").parquet(folder)


def append_batches(spark: SparkSession, staged: str, sink: Callable[[DataFrame, int], None],
                   parallel: int = PARALLEL_APPENDS) -> None:
    """Pass every staged batch to a sink that skips what it already holds.

    An error stops the run after the appends under way, and the next run repeats that batch.
    """
    append = lambda batch: sink(spark.read.parquet(f"{staged}/batch_id={batch}"), batch)
    with ThreadPoolExecutor(parallel) as pool:
        for _ in pool.map(append, batch_folders(spark, staged)):
            pass


def feed_stream(spark: SparkSession, staged: str, source: str, start: Callable[[], StreamingQuery]) -> None:
    """Move staged batches one by one into the folder that a stream reads, each once the last is processed.

    So every micro-batch of the stream is one recorded batch and begins with the watermark
    that the batches before it left.  A batch that was moved but not processed when a run
    ended is processed first in the next.  Folders are renamed, which must be atomic.
    """
    query = start()
    try:
        query.processAllAvailable()
        for batch in batch_folders(spark, staged):
            move_folder(spark, f"{staged}/batch_id={batch}", f"{source}/batch-{batch}")
            query.processAllAvailable()
    finally:
        query.stop()
