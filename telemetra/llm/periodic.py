"""Periodic runs in texts: stretches that repeat a few words over and over.

A run with period q is a stretch whose words are equal q apart and that holds at least
``LEAST_COPIES`` copies of its shortest repeated part.  Short periods are found by
comparing each text with itself shifted by every one of them.  Longer ones are found per
scale, a range of periods from k/2 to k.  Every k words in a row get one hash, and of each
k/2 such hashes in a row the least one is picked.  Inside a run the picks repeat at the
distance of its period, so two neighbouring picks with equal hashes are a seed.  Seeds are
extended word by word to the run's exact borders.

Numpy does this for many texts at once; a work item is a batch of texts of bounded size, or
a single longer text.  Words compare as whole byte strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from telemetra.llm.hashing import mixed

LEAST_COPIES, LEAST_WORDS = 4, 6
#: Periods up to this one are compared directly.
SHORT = 8
#: Texts are scanned together up to this many characters.
TOGETHER = 1 << 21

SCHEMA = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def is_shortest(words: np.ndarray, start: int, period: int) -> bool:
    """Whether a run's part of ``period`` words is no repetition of a shorter one."""
    left, factor = period, 2
    factors = set()
    while factor * factor <= left:
        while left % factor == 0:
            factors.add(factor)
            left //= factor
        factor += 1
    factors |= {left} - {1}
    steps = (period // f for f in factors)
    return not any(np.array_equal(words[start : start + period], words[start + s : start + s + period]) for s in steps)


def equal_ahead(one: np.ndarray, other: np.ndarray) -> int:
    """How many values two arrays share from their starts on."""
    length, done, step = min(len(one), len(other)), 0, 64
    while done < length:
        stop = min(done + step, length)
        differ = np.flatnonzero(one[done:stop] != other[done:stop])
        if len(differ):
            return done + int(differ[0])
        done, step = stop, step * 2
    return length


def short_runs(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    for period in range(1, min(SHORT, len(words) // LEAST_COPIES) + 1):
        starts, ends = stretches(words[period:] == words[:-period])
        long = np.flatnonzero(ends - starts + period >= max(LEAST_WORDS, LEAST_COPIES * period))
        for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
            if is_shortest(words, start, period):
                yield start, end + period - start, period


def picked(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions of the first least value of every ``width`` values in a row; ``width`` is a power of two."""
    least, place, step = hashes, np.arange(len(hashes)), 1
    while step < width:
        later = least[step:] < least[:-step]
        least = np.where(later, least[step:], least[:-step])
        place = np.where(later, place[step:], place[:-step])
        step *= 2
    chosen = np.zeros(len(hashes), dtype=bool)
    chosen[place] = True
    return np.flatnonzero(chosen)


def long_runs(words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs with periods above ``SHORT``.  ``bounds`` are the texts' borders in ``words``."""
    hashes, origins, size = mixed(words.astype(np.uint64) + np.uint64(1 << 40)), bounds[:-1], 1
    while True:
        if size > SHORT:
            # A text must hold four copies of more than size / 2 words.
            lengths = np.diff(bounds)
            fits = lengths > LEAST_COPIES * (size // 2)
            if not fits.any():
                return
            if not fits.all():
                kept = np.repeat(fits, lengths)
                words, hashes, origins = words[kept], hashes[kept], origins[fits]
                bounds = np.concatenate([[0], np.cumsum(lengths[fits])])
            for start, length, period in scale_runs(words, hashes[: len(words) - size + 1], size):
                text = np.searchsorted(bounds, start, "right") - 1
                yield start + int(origins[text] - bounds[text]), length, period
        longer = np.zeros(len(words), dtype=np.uint64)
        whole = max(len(words) - size, 0)
        longer[:whole] = mixed(hashes[:whole] * np.uint64(3) + hashes[size:])
        hashes, size = longer, size * 2


def scale_runs(words: np.ndarray, hashes: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
    """Runs with periods from ``size`` / 2 (left out) to ``size``, given the hashes of all ``size`` words in a row."""
    places = picked(hashes, size // 2)
    order = np.lexsort((places, hashes[places]))
    places = places[order]
    values = hashes[places]
    gaps = np.diff(places)
    seeds = np.flatnonzero((values[1:] == values[:-1]) & (gaps > size // 2) & (gaps <= size))
    seen = {}  # per period, where its last run ended
    for place, period in sorted(zip(places[seeds].tolist(), gaps[seeds].tolist(), strict=True)):
        if place < seen.get(period, 0):
            continue
        end = place + period + equal_ahead(words[place:], words[place + period :])
        start = place - equal_ahead(words[:place][::-1], words[: place + period][::-1])
        seen[period] = end - period
        if end - start >= LEAST_COPIES * period and is_shortest(words, start, period):
            yield start, end - start, period


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of all runs of each text, given as words, in order."""
    # A word of its own after each text keeps runs from crossing to the next one.
    flat = [word for text in texts for word in (*text, b"")]
    codes = pa.array(flat, pa.large_binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum([len(text) + 1 for text in texts])])
    codes[bounds[1:] - 1] = -np.arange(1, len(texts) + 1)
    found = [[] for _ in texts]
    for start, length, period in (*short_runs(codes), *long_runs(codes, bounds)):
        text = int(np.searchsorted(bounds, start, "right")) - 1
        found[text].append((start - int(bounds[text]), length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run contains after its first copy."""
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return [word for word, inside in zip(words, np.cumsum(depth[:-1]).tolist(), strict=True) if not inside] if runs else words


def find_periodic_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, all ``runs`` by start, then period, and the ``collapsed`` text of every document.

    Words are separated by ASCII white space and counted from 0.  No neighbouring word could
    extend a run.  Runs may overlap.  ``collapsed`` has the words left when each run keeps
    its first copy only, joined by single spaces.  A NULL or empty text has no runs and
    collapses to an empty one.  Rows may repeat; columns besides ``doc_id`` and ``text`` are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            while first < batch.num_rows:
                last, texts, held = first, [], 0
                while last < batch.num_rows and (not texts or held < TOGETHER):
                    text = (batch.column(1)[last].as_py() or "").encode()
                    texts.append(text.split())
                    last, held = last + 1, held + len(text)
                runs = find_runs(texts)
                rows = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in found] for found in runs]
                kept = [b" ".join(collapse(*pair)).decode() for pair in zip(texts, runs, strict=True)]
                ids = batch.column(0).slice(first, last - first)
                kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(rows, kind), pa.array(kept, pa.string())], names=["doc_id", "runs", "collapsed"])
                first = last

    return documents.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(scan, SCHEMA)
