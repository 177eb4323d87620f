"""Words, word windows and MinHash values of many texts at once, with numpy.

Texts arrive as Arrow arrays inside Spark tasks.  Words become 64-bit hashes
of their UTF-8 bytes with A-Z lower-cased, so one pass of array operations
handles thousands of texts; a bounded slice of them is in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 17

_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _table(is_word) -> np.ndarray:
    """Per byte its lower-cased value, or 0 for a separator."""
    codes = np.arange(256)
    lower = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    return np.where(is_word(lower), lower + 1, 0).astype(np.uint64)


#: Words are runs of anything but ASCII white space.
SPACED = _table(lambda b: (b != 32) & ((b < 9) | (b > 13)))
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = _table(lambda b: (b >= 128) | ((b >= 97) & (b <= 122)) | ((b >= 48) & (b <= 57)))


class Words(NamedTuple):
    """The words of a slice of texts, in order."""

    first_text: int
    hashes: np.ndarray  # uint64, one per word
    bounds: np.ndarray  # index of each text's first word, then the number of words
    starts: np.ndarray  # byte offset of each word within its text
    ends: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = values ^ (values >> np.uint64(32))
    values = values * _STEP
    return values ^ (values >> np.uint64(29))


_powers = {}


def _powers_of(base: np.uint64, count: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, kept per worker up to one slice."""
    known = _powers.get(int(base))
    if known is None or len(known) < count:
        factors = np.full(max(count, SLICE_BYTES), base, dtype=np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if count <= 4 * SLICE_BYTES:
            _powers[int(base)] = known
    return known[:count]


def words(texts: pa.Array, table: np.ndarray = SPACED) -> Iterator[Words]:
    """The words of every text, a slice of about ``SLICE_BYTES`` at a time.

    NULL counts as a text without words.
    """
    texts = pc.fill_null(pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield _slice_words(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], table)
        first = last


def _slice_words(first: int, data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    codes = table[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = codes > 0
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1]
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    starts_here[cut] = inside[cut]
    starts = np.flatnonzero(starts_here)
    # A word ends where white space, the next word or the slice's end follows.
    ends_here = ~inside
    ends_here[cut] = True
    stops = np.flatnonzero(ends_here)
    ends = stops[np.searchsorted(stops, starts, "right")] if len(starts) else starts
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes * _powers_of(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data) + 1)[starts]
    hashes = mixed(hashes + (ends - starts).astype(np.uint64) * _STEP)
    bounds = np.searchsorted(starts, offsets)
    shift = np.repeat(offsets[:-1], np.diff(bounds))
    return Words(first, hashes, bounds, starts - shift, ends - shift)


def windows(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``length`` words, and where each text's begin.

    A text with fewer words, but not none, has one window of all its words.
    """
    counts = np.diff(found.bounds)
    sums = np.zeros(len(found.hashes), dtype=np.uint64)
    for step, factor in enumerate(_powers_of(_BASE, length)):
        sums[: max(len(sums) - step, 0)] += found.hashes[step:] * factor
    for text in np.flatnonzero((counts > 0) & (counts < length)):
        start, end = found.bounds[text], found.bounds[text + 1]
        sums[start] = (found.hashes[start:end] * _powers_of(_BASE, end - start)).sum(dtype=np.uint64)
    kept = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(kept)])
    positions = np.arange(bounds[-1]) + np.repeat(found.bounds[:-1] - bounds[:-1], kept)
    return mixed(sums[positions]), bounds


def stretches(found: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words from each of ``starts`` up to each of ``ends``."""
    sums = np.zeros(len(found.hashes) + 1, dtype=np.uint64)
    np.cumsum(found.hashes * _powers_of(_BASE, len(found.hashes)), out=sums[1:])
    ends = np.minimum(ends, len(found.hashes))
    return mixed((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(found.hashes) + 1)[starts] + (ends - starts).astype(np.uint64))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingle_sets(texts: pa.Array, length: int, table: np.ndarray = SPACED) -> Iterator[np.ndarray]:
    """Each text's sorted distinct window hashes."""
    for found in words(texts, table):
        hashes, bounds = windows(found, length)
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield distinct(hashes[start:end])


class MinHasher:
    """Band keys of sets: sets that agree in one band share a key.

    With ``rows`` values to a band, two sets of similarity s share a given
    band with probability s ** rows.
    """

    PIECE = 4096

    def __init__(self, bands: int, rows: int) -> None:
        self.bands, self.rows = bands, rows
        seeds = mixed(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64) * _BASE)
        self.factors = (seeds[::2] >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
        self.masks = (seeds[1::2] >> np.uint64(32)).astype(np.uint32)[:, None]
        self.mixers = mixed(seeds[: bands * rows]).reshape(bands, rows) | np.uint64(1)

    def keys(self, values: np.ndarray) -> np.ndarray:
        """One 64-bit key per band for a non-empty set of 64-bit hashes."""
        short = (values >> np.uint64(32)).astype(np.uint32)
        least = None
        for start in range(0, len(short), self.PIECE):
            piece = ((short[start : start + self.PIECE] ^ self.masks) * self.factors).min(axis=1)
            least = piece if least is None else np.minimum(least, piece)
        sums = (least.astype(np.uint64).reshape(self.bands, self.rows) * self.mixers).sum(axis=1, dtype=np.uint64)
        return mixed(sums + np.arange(1, self.bands + 1, dtype=np.uint64) * _STEP).astype(np.int64)
