"""Quality classification by importance resampling.

Two generative models of hashed words and word pairs, one of target text (known
good documents) and one of the raw corpus, give each document the importance
weight p_target / p_raw.  Documents are then sampled without replacement by
those weights: the k largest sums of log weight and Gumbel noise are kept.

A document's weight is that of an average passage of ``PASSAGE`` words from it, so that long
documents are judged like short ones.  Labelled documents that the models don't see tell
which weights good text has.

Both models start from counts over whole tables.  A word or pair has a say only
where the models differ clearly, by a factor of ``LEAST_RATIO`` and
``LEAST_DEVIATIONS`` standard deviations.  The labelled documents must show the same difference: text that is
merely frequent, such as a page copied a thousand times, isn't held against it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.hashing import Words, mixed, words
from telemetra.llm.storage import stored

BUCKETS = 1 << 18
#: Labelled documents that the target model is fitted on, chosen by hash.
MOST_LABELS = 20_000
LEAST_RATIO, LEAST_DEVIATIONS = 2.0, 3.0
#: Words that a log weight stands for; shorter texts count as if filled up with neutral words.
PASSAGE = 100
#: One label in so many is held out.  As many documents are kept as have the log weight that
#: all but ``GOOD_LOST`` of the held-out good ones reach, or ``LEAST_LOG_WEIGHT`` without any.
HELD_OUT, GOOD_LOST, LEAST_LOG_WEIGHT = 4, 0.01, -6.0


def features(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and of all pairs of neighbours; -1 across texts."""
    singles = (found.hashes % np.uint64(BUCKETS)).astype(np.int64)
    pairs = np.full(len(singles), -1)
    if len(singles):
        pairs[:-1] = mixed(found.hashes[:-1] * np.uint64(3) + found.hashes[1:]) % np.uint64(BUCKETS)
        pairs[found.bounds[1:][found.bounds[1:] > 0] - 1] = -1
    return singles, pairs


def count_features(documents: DataFrame) -> DataFrame:
    """Per bucket, its count over all, labelled and target documents.

    ``documents`` has ``text`` and ``target``: true, false, or NULL if unlabelled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((3, BUCKETS), dtype=np.int64)
        for batch in batches:
            target = batch.column(1)
            labelled, good = (x.to_numpy(zero_copy_only=False) for x in (target.is_valid(), target.fill_null(False)))
            for found in words(batch.column(0)):
                counts = np.diff(found.bounds)
                rows = slice(found.first_text, found.first_text + len(counts))
                for buckets in features(found):
                    for total, chosen in zip(totals, (None, labelled[rows], good[rows]), strict=True):
                        some = buckets if chosen is None else buckets[np.repeat(chosen, counts)]
                        total += np.bincount(some[some >= 0], minlength=BUCKETS)
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(t[seen]) for t in totals)], names=["bucket", "raw", "labelled", "target"])

    counted = documents.select("text", "target").mapInArrow(count, "bucket long, raw long, labelled long, target long")
    return counted.groupBy("bucket").agg(*(F.sum(c).alias(c) for c in ("raw", "labelled", "target")))


def log_ratios(counts: DataFrame) -> dict[int, float]:
    """Log of p_target / p_raw of the buckets in which the models differ clearly.

    At most ``BUCKETS`` rows, whatever the size of the corpus.
    """
    table = counts.toArrow()
    bucket, raw, labelled, target = (table[c].to_numpy().astype(float) for c in ("bucket", "raw", "labelled", "target"))
    ratios = []
    for base in (raw, labelled):
        expected = base * target.sum() / max(base.sum(), 1)
        ratio = np.log((target + 1) / (expected + 1))
        clear = (np.abs(target - expected) >= LEAST_DEVIATIONS * np.sqrt(expected + 1)) & (np.abs(ratio) >= np.log(LEAST_RATIO))
        ratios.append(np.where(clear, ratio, 0))
    agreed = np.where(ratios[0] * ratios[1] > 0, np.sign(ratios[0]) * np.minimum(*np.abs(ratios)), 0)
    return {int(b): float(r) for b, r in zip(bucket, agreed, strict=True) if r}


def weigh(documents: DataFrame, ratios: dict[int, float]) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``log_weight`` of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(BUCKETS + 1)  # the last entry is that of no pair
        table[list(ratios)] = list(ratios.values())
        for batch in batches:
            weights = np.zeros(batch.num_rows)
            for found in words(batch.column(1)):
                singles, pairs = features(found)
                sums = np.concatenate([[0], np.cumsum(table[singles] + table[pairs])])
                passages = np.maximum(np.diff(found.bounds) / PASSAGE, 1)
                weights[found.first_text : found.first_text + len(found.bounds) - 1] = np.diff(sums[found.bounds]) / passages
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(weights)], names=["doc_id", "text_hash", "log_weight"])

    return documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64(F.coalesce("text", F.lit("")))).mapInArrow(score, "doc_id long, text_hash long, log_weight double")


def keep_largest(scored: DataFrame, count: int, bins: int = 100) -> DataFrame:
    """Add ``kept``: whether a row is among the ``count`` largest by ``key``.

    Counts per bin of the key find the bin that holds the last place; only that
    bin's rows are ordered.  Equal keys are told apart by ``doc_id``.
    """
    binned = scored.withColumn("bin", F.floor(F.greatest(F.least("key", F.lit(100.0)), F.lit(-100.0)) * bins))
    left, cut = count, None
    for row in binned.groupBy("bin").count().orderBy(F.desc("bin")).toLocalIterator():
        if left <= row["count"]:
            cut = row["bin"]
            break
        left -= row["count"]
    if cut is None:
        return binned.withColumn("kept", F.lit(True)).drop("bin")
    place = F.coalesce("doc_id", F.lit(-1))
    last = binned.where(F.col("bin") == cut).select("key", place.alias("place")).orderBy(F.desc("key"), "place").limit(left)
    last = last.agg(F.min(F.struct("key", -F.col("place"))).alias("last")).first()["last"]
    if last is None:
        return binned.withColumn("kept", F.col("bin") > cut).drop("bin")
    at_most = (F.col("key") > last[0]) | ((F.col("key") == last[0]) & (place <= -last[1]))
    return binned.withColumn("kept", (F.col("bin") > cut) | ((F.col("bin") == cut) & at_most)).drop("bin")


def resample_documents(documents: DataFrame, labels: DataFrame, keep: int | None = None, seed: int = 0) -> DataFrame:
    """``doc_id``, ``text_hash``, ``log_weight``, ``key`` and ``kept`` of every document.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; target text is of
    quality 1 and not toxic.  ``keep`` is the number of documents to sample; by
    default as many as have the log weight of good text.  The
    noise follows from ``doc_id`` and ``seed``, so reruns agree.  A NULL or empty
    text has log weight 0.  Without labels all weights are 0.
    """
    known = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("target"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(MOST_LABELS)
    )
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(HELD_OUT)) == 0
    ratios = log_ratios(count_features(documents.join(F.broadcast(known.where(~held_out)), "doc_id", "left")))
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = stored(weigh(documents, ratios).withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))))
    if keep is None:
        good = scored.join(F.broadcast(known.where(held_out & F.col("target"))), "doc_id")
        least = good.agg(F.percentile("log_weight", F.lit(GOOD_LOST)).alias("least")).first()["least"]
        keep = scored.where(F.col("log_weight") >= (LEAST_LOG_WEIGHT if least is None else min(least, 0.0))).count()
    return keep_largest(scored, keep)
