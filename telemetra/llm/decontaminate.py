"""Find benchmark passages in documents.

The benchmark's ten-word windows are hashed into a table that every task holds;
the tasks slide over all words of their documents, look each window up, and
compare the words themselves before a hit counts.  A benchmark with more windows
than one table may hold is scanned in several passes, and their hits are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.hashing import ALPHANUMERIC, Words, windows, words

WINDOW_WORDS = 10
#: Windows in one broadcast table, about 200 bytes each.
MOST_WINDOWS = 500_000

_BITS = 22
_LETTERS = bytes(int(code - 1) if code else 32 for code in ALPHANUMERIC)


def plain(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode().translate(_LETTERS).split()


def benchmark_windows(benchmark: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """``item_id`` and ``window`` (its words, space-joined), without repeats.

    An item of fewer words than ``length``, but not none, is one window.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0), batch.column(1), strict=True):
                found = plain(text.as_py())
                cuts = [b" ".join(found[i : i + length]) for i in range(max(1, len(found) - length + 1))] if found else []
                yield pa.RecordBatch.from_arrays([pa.array([item.as_py()] * len(cuts), pa.string()), pa.array(cuts, pa.binary())], names=["item_id", "window"])

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    return items.mapInArrow(cut, "item_id string, window binary").distinct()


class WindowTable:
    """Hashes of known windows, the words behind them and the items they are from."""

    def __init__(self, rows: list[tuple[str, bytes]]) -> None:
        self.items: dict[bytes, list[str]] = {}
        for item, window in rows:
            self.items.setdefault(window, []).append(item)
        known = list(self.items)
        lengths = np.array([window.count(b" ") + 1 for window in known])
        self.by_length = {}
        for length in np.unique(lengths).tolist():
            texts = pa.array([w.decode() for w, n in zip(known, lengths, strict=True) if n == length], pa.string())
            hashes = np.concatenate([windows(found, length)[0] for found in words(texts, ALPHANUMERIC)])
            maybe = np.zeros(1 << _BITS, dtype=bool)
            maybe[hashes >> np.uint64(64 - _BITS)] = True
            self.by_length[length] = maybe, np.sort(hashes)

    def hits(self, found: Words) -> Iterator[tuple[int, int]]:
        """First word and length of windows with a known hash."""
        sizes = np.diff(found.bounds)
        for length, (maybe, hashes) in self.by_length.items():
            seen, bounds = windows(found, length)
            spots = np.flatnonzero(maybe[seen >> np.uint64(64 - _BITS)])
            places = np.minimum(np.searchsorted(hashes, seen[spots]), len(hashes) - 1)
            spots = spots[hashes[places] == seen[spots]]
            texts = np.searchsorted(bounds, spots, "right") - 1
            whole = sizes[texts] >= length  # a shorter text has no such window
            spots, texts = spots[whole], texts[whole]
            yield from ((int(s), length) for s in spots - bounds[texts] + found.bounds[texts])


def scan(documents: DataFrame, rows: list[tuple[str, bytes]]) -> DataFrame:
    """``doc_id``, ``n_words``, hit ``spans`` of words and ``items`` found."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WindowTable(rows)
        for batch in batches:
            counts = np.zeros(batch.num_rows, dtype=np.int64)
            spans, items = [[] for _ in range(batch.num_rows)], [set() for _ in range(batch.num_rows)]
            for found in words(batch.column(1), ALPHANUMERIC):
                sizes = np.diff(found.bounds)
                counts[found.first_text : found.first_text + len(sizes)] = sizes
                open_text, data = -1, b""
                for start, length in sorted(table.hits(found)):
                    row = int(np.searchsorted(found.bounds, start, "right")) - 1
                    if row != open_text:
                        open_text, data = row, batch.column(1)[found.first_text + row].as_py().encode().translate(_LETTERS)
                    window = b" ".join(data[found.starts[start] : found.ends[start + length - 1]].split())
                    if known := table.items.get(window):
                        first, merged = start - int(found.bounds[row]), spans[found.first_text + row]
                        items[found.first_text + row].update(known)
                        if merged and first <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], first + length)
                        else:
                            merged.append([first, first + length])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts),
                    pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
                    pa.array([sorted(i) for i in items], pa.list_(pa.string())),
                ],
                names=["doc_id", "n_words", "spans", "items"],
            )

    schema = "doc_id long, n_words long, spans array<struct<start:long,end:long>>, items array<string>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, length: int = WINDOW_WORDS, most_windows: int = MOST_WINDOWS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``items`` of every document.

    ``spans`` are the disjoint word ranges (from 0, end exclusive) covered by
    benchmark windows, ``n_hit`` their words, and ``items`` the sorted ids of the
    items they come from.  A NULL text has no words; items without words match
    nothing; a NULL item id counts as the empty text.
    """
    found = benchmark_windows(benchmark, length)
    passes = max(1, -(-found.count() // most_windows))
    scans = [
        scan(documents, [(r.item_id, bytes(r.window)) for r in found.where(F.pmod(F.xxhash64("item_id", "window"), F.lit(passes)) == k).collect()])
        for k in range(passes)
    ]
    if passes == 1:
        merged = scans[0]
    else:
        merged = scans[0]
        for other in scans[1:]:
            merged = merged.unionAll(other)
        merged = merged.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        merged = merged.withColumn("spans", disjoint("spans"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return merged.select("doc_id", "n_words", hit.alias("n_hit"), "spans", "items")


def disjoint(spans: str) -> F.Column:
    """Merge sorted spans that touch or overlap."""
    kind = "array<struct<start:long,end:long>>"

    def add(done, span):
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (last["end"] >= span["start"]), F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(
            F.concat(done, F.array(span))
        )

    return F.aggregate(spans, F.array().cast(kind), add)
