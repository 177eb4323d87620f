"""Remove passages that repeat across or within documents.

A passage is a copy if it shares 20 words in a row with an earlier text, and counts
as one piece with edited parts as long as its five-word shingles stay similar.  Two
passages of 20 words or more with a Jaccard similarity of 0.8 always share 20 words
in a row, since each edit costs them several shingles.

1. Every stretch of 20 words has a MinHash value, the least hash of its eight-word
   shingles.  Neighbouring stretches mostly share theirs, so few values are kept, and
   any 20 words that two texts share give both the same one.
2. Consecutive values cut a text into overlapping paragraphs.  Those that meet in a
   value are compared as a whole, which gives the runs of copied paragraphs.
3. Beyond the ends of a run, the shingles near it are compared with those near the
   same value in all other texts.  This finds the exact borders of the passage, and
   its rest after an edit; the Jaccard similarity of the whole then decides.

Each step aggregates hashes, so a passage may have any number of copies and no pairs
are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.hashing import mixed, stretches, windows, words
from telemetra.llm.storage import stored

SHINGLE_WORDS = 5
SIMILAR = 0.8
#: Removed runs have at least this many words; smaller gaps inside are closed.
LEAST_RUN, MOST_GAP = 20, 8
VALUE_WORDS = 8
#: Shingles of a stretch, of which the least is its MinHash value.
CHOICE = LEAST_RUN - VALUE_WORDS + 1
#: Words beyond a run's last value that can belong to its passage: the rest of the
#: copy, an edit, and a piece after it that is too short to have a value of its own.
REACH = CHOICE - 1 + MOST_GAP + LEAST_RUN - 1


def owners(bounds: np.ndarray, spots: np.ndarray) -> np.ndarray:
    """The text that each of the ``spots`` lies in."""
    return np.searchsorted(bounds, spots, "right") - 1


def repeated(keys: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Whether each key stands earlier in its text."""
    order = np.lexsort((np.arange(len(keys)), keys, texts))
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:]] = (keys[order[1:]] == keys[order[:-1]]) & (texts[order[1:]] == texts[order[:-1]])
    return again


def find_paragraphs(documents: DataFrame) -> DataFrame:
    """``key``, ``doc_id`` and ``first`` word of every MinHash value.

    ``paragraph`` is the hash of all words from there to the end of the next value's
    shingle, which begins ``step`` words later; both are 0 for a text's last value.
    ``again`` and ``paragraph_again`` tell whether the same stands earlier in the text.
    ``before`` and ``after`` are hashes of the words within reach on both sides.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for found in words(batch.column(1)):
                hashes, bounds = windows(found, VALUE_WORDS)
                if len(hashes) < CHOICE:
                    continue
                starts = np.arange(len(hashes) - CHOICE + 1)
                least = np.lib.stride_tricks.sliding_window_view(hashes, CHOICE).argmin(axis=1) + starts
                spots = np.unique(least[starts + CHOICE <= bounds[owners(bounds, starts) + 1]])
                if not len(spots):
                    continue
                text = owners(bounds, spots)
                first = spots - bounds[text]
                step = np.append(np.where(np.diff(text) == 0, np.diff(first), 0), 0)
                begin = found.bounds[text] + first
                paragraph = np.where(step > 0, stretches(found, begin, begin + step + VALUE_WORDS), np.uint64(0))
                before = stretches(found, np.maximum(begin - REACH, found.bounds[text]), begin + VALUE_WORDS)
                after = stretches(found, begin, np.minimum(begin + VALUE_WORDS + REACH, found.bounds[text + 1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes[spots].view(np.int64)), pa.array(ids[found.first_text + text]), pa.array(first.astype(np.int32)), pa.array(repeated(hashes[spots], text)),
                        pa.array(paragraph.view(np.int64)), pa.array(step.astype(np.int32)), pa.array(repeated(paragraph, text)),
                        pa.array(before.view(np.int32)[::2]), pa.array(after.view(np.int32)[::2]),
                    ],
                    names=["key", "doc_id", "first", "again", "paragraph", "step", "paragraph_again", "before", "after"],
                )

    return documents.mapInArrow(choose, "key long, doc_id long, first int, again boolean, paragraph long, step int, paragraph_again boolean, before int, after int")


def shingles_beside(marked: DataFrame) -> DataFrame:
    """Shingles near given windows, with a ``key`` of window, side and shingle.

    ``marks`` holds the ``first`` word and ``key`` of each window, whether to look
    ``after`` it, and how many words to ``reach``.  ``again`` tells whether the
    same shingle stands near the same words earlier in the text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            every = batch.column(2).flatten()
            first, key, after, reach = (every.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4))
            rows = np.repeat(np.arange(len(ids)), batch.column(2).value_lengths().to_numpy(zero_copy_only=False))
            for found in words(batch.column(1)):
                hashes, bounds = windows(found, SHINGLE_WORDS)
                here = slice(*np.searchsorted(rows, [found.first_text, found.first_text + len(bounds) - 1]))
                text, begin = rows[here] - found.first_text, first[here]
                # Where the same window comes again, that one looks on from there.
                order = np.lexsort((begin, after[here], key[here], text))
                step = np.diff(begin[order])
                step[(np.diff(key[here][order]) != 0) | (np.diff(after[here][order]) != 0) | (np.diff(text[order]) != 0)] = 1 << 40
                far = np.empty(len(begin), dtype=np.int64)
                far[order] = np.where(after[here][order] > 0, np.append(step, 1 << 40), np.append(1 << 40, step)[: len(begin)])
                far = np.minimum(far, reach[here])
                # The first shingles lie partly in the window, so that even one more word counts.
                end = begin + VALUE_WORDS - SHINGLE_WORDS + 1
                low = np.where(after[here] > 0, end, np.maximum(begin - far, 0))
                high = np.where(after[here] > 0, np.minimum(end + far, np.diff(bounds)[text]), begin)
                counts = np.maximum(high - low, 0)
                if not counts.sum():
                    continue
                at = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
                salt = mixed(key[here].view(np.uint64) * np.uint64(2) + after[here].astype(np.uint64))
                text, begin = np.repeat(text, counts), np.repeat(begin, counts)
                keys = mixed(hashes[bounds[text] + at] + np.repeat(salt, counts))
                order = np.lexsort((at, begin, keys, text))
                at, begin, keys, text = at[order], begin[order], keys[order], text[order]
                new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])])
                heads, group = np.flatnonzero(new), np.cumsum(new) - 1
                original = begin == begin[heads][group]
                again = at > np.maximum.reduceat(np.where(original, at, -1), heads)[group]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(ids[found.first_text + text]), pa.array(at.astype(np.int32)), pa.array(again)],
                    names=["key", "doc_id", "first", "again"],
                )

    return marked.select("doc_id", "text", "marks").mapInArrow(cut, "key long, doc_id long, first int, again boolean")


def copied_runs(places: DataFrame, length: int) -> DataFrame:
    """Runs of neighbouring ``places`` whose words stand in an earlier text."""
    # Plain numbers keep this aggregation, which sees every shingle, small.
    firsts = places.groupBy("key").agg(F.min("doc_id").alias("kept_in"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = places.join(firsts, "key").where("again or doc_id > kept_in")
    island = F.col("first") - F.dense_rank().over(Window.partitionBy("doc_id").orderBy("first"))
    return copies.withColumn("island", island).groupBy("doc_id", "island").agg(
        F.min("first").alias("first"), (F.max("first") + length).alias("last"), F.collect_set("kept_in").alias("kept_in")
    ).drop("island")


def copied_paragraphs(places: DataFrame) -> DataFrame:
    """Runs of overlapping paragraphs whose words all stand in an earlier text.

    ``first_key`` and ``last_key`` are the MinHash values at both ends.
    """
    whole = places.where("step > 0").groupBy("paragraph").agg(F.min("doc_id").alias("whole_in"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = places.where("again or doc_id > kept_in").join(whole, "paragraph", "left")
    on = F.coalesce(F.expr("step > 0 and (paragraph_again or doc_id > whole_in)"), F.lit(False))
    ordered = Window.partitionBy("doc_id").orderBy("first")
    copies = copies.withColumn("on", on).withColumn("begins", F.when(F.lag("on").over(ordered), 0).otherwise(1))
    return copies.withColumn("run", F.sum("begins").over(ordered)).groupBy("doc_id", "run").agg(
        F.min("first").alias("first"),
        (F.max("first") + VALUE_WORDS).alias("last"),
        F.collect_set(F.when(F.col("on"), F.col("whole_in")).otherwise(F.col("kept_in"))).alias("kept_in"),
        F.min_by("key", "first").alias("first_key"),
        F.max_by("key", "first").alias("last_key"),
    ).drop("run")


def borders(runs: DataFrame, places: DataFrame) -> DataFrame:
    """Where to look for the rest of a passage: ``marks`` of every ``doc_id``.

    These are the ends of all ``runs``, and the ``places`` with the same value to
    compare them with: of places with the same words within reach, only the first.
    """
    ordered = Window.partitionBy("doc_id").orderBy("first")
    before = F.col("first") - F.coalesce(F.lag("last").over(ordered), F.lit(0))
    after = F.coalesce(F.lead("first").over(ordered) - F.col("last"), F.lit(REACH))
    side = lambda first, key, after, free: F.struct(first.alias("first"), F.col(key).alias("key"), F.lit(after).alias("after"), F.col(free).alias("free"))
    ends = runs.select("doc_id", "first", "last", "first_key", "last_key", before.alias("before"), after.alias("behind")).select(
        "doc_id", F.inline(F.array(side(F.col("first"), "first_key", 0, "before"), side(F.col("last") - VALUE_WORDS, "last_key", 1, "behind")))
    )
    ends = stored(ends.where("free > 0").select("doc_id", "first", "key", "after", F.least(F.col("free") + MOST_GAP, F.lit(REACH)).alias("reach")))
    asked = ends.groupBy("key", "after").agg(F.max("reach").alias("reach"))
    near = places.select("key", "doc_id", "first", F.col("before").alias("words_before"), F.col("after").alias("words_after")).join(asked, "key")
    near = near.groupBy("key", "after", "reach", F.when(F.col("after") > 0, F.col("words_after")).otherwise(F.col("words_before")).alias("words"))
    others = near.agg(F.min(F.struct("doc_id", "first")).alias("place")).select("place.*", "key", "after", "reach")
    marks = ends.unionByName(others).groupBy("doc_id", "first", "key", "after").agg(F.max("reach").alias("reach"))
    return marks.groupBy("doc_id").agg(F.collect_list(F.struct("first", "key", "after", "reach")).alias("marks"))


def similar_runs(pieces: list[dict]) -> list[tuple[int, int, list[int]]]:
    """Passages made of copied ``pieces`` of one text and the edits between them.

    An edit of a few words changes the shingles over it here, and at least those over
    its borders in the other text.
    """
    merged: list[list] = []
    for piece in sorted(pieces, key=lambda p: (p["first"], p["last"])):
        # Pieces are one if no shingle between them is missing.
        if merged and piece["first"] <= merged[-1][1] - SHINGLE_WORDS + 1:
            merged[-1][1] = max(merged[-1][1], piece["last"])
            merged[-1][2].update(piece["kept_in"])
        else:
            merged.append([piece["first"], piece["last"], set(piece["kept_in"])])
    first, last = np.array([m[0] for m in merged]), np.array([m[1] for m in merged])
    same = last - first - SHINGLE_WORDS + 1
    lost = np.append(0, first[1:] - last[:-1] + 2 * (SHINGLE_WORDS - 1))
    # Sums of same - lost * SIMILAR / (1 - SIMILAR); a similar range has none below 0.
    lost = np.where(np.append(0, first[1:] - last[:-1]) > MOST_GAP, 1 << 40, lost * round(SIMILAR / (1 - SIMILAR)))
    ends = np.cumsum(same - lost)
    best = np.maximum.accumulate(ends[::-1])[::-1]
    farthest = np.searchsorted(-best, -(ends - same), "right") - 1
    found: list[tuple[int, int, set]] = []
    for start, stop in enumerate(farthest):
        if last[stop] - first[start] < LEAST_RUN:
            continue
        kept = set().union(*(m[2] for m in merged[start : stop + 1])) if not found or last[stop] > found[-1][1] else set()
        if found and first[start] - found[-1][1] <= MOST_GAP:
            found[-1] = (found[-1][0], max(found[-1][1], int(last[stop])), found[-1][2] | kept)
        else:
            found.append((int(first[start]), int(last[stop]), kept))
    return [(a, b, sorted(kept)) for a, b, kept in found]


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages to remove: ``doc_id``, ``first`` and ``last`` word (from 0, end
    exclusive), and ``kept_in``, the first documents that hold their text.

    Words stay in the document with the smallest id, at their first place.  A NULL or
    empty text, and rows without ``doc_id``, have no passages.  ``doc_id`` must be
    unique.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    paragraphs = find_paragraphs(texts)
    shared = paragraphs.groupBy("key").agg(F.min("doc_id").alias("kept_in"), F.count("*").alias("n")).where("n > 1").drop("n")
    places = stored(paragraphs.join(shared, "key"))
    runs = stored(copied_paragraphs(places))
    beside = copied_runs(stored(shingles_beside(texts.join(borders(runs, places), "doc_id"))), SHINGLE_WORDS)
    pieces = runs.select("doc_id", "first", "last", "kept_in").unionByName(beside).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "kept_in")).alias("pieces"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, *run) for doc, found in zip(*(c.to_pylist() for c in batch.columns), strict=True) for run in similar_runs(found)]
            columns = list(zip(*rows, strict=True)) or [[], [], [], []]
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "first", "last", "kept_in"])

    return pieces.mapInArrow(join, "doc_id long, first int, last int, kept_in array<long>")
