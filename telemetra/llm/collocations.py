"""Collocations: phrases whose words stand together far more often than by chance.

Texts are cut into pieces at punctuation, and pieces into chunks that begin at certain words,
picked by their hash.  Repeated passages thus give equal chunks, wherever they stand.  Each
chunk also shows the next few words, so that every phrase lies whole within the chunk that
holds its first word; it is counted there and nowhere else.  Distinct chunks with their
frequencies form a dictionary, and phrases are counted in it, weighted by those.

Phrases are counted by length.  A phrase can only be frequent if the two phrases one word
shorter inside it are; a bit array of fixed size tells most of the others apart, so that few
rare phrases are ever shuffled.  It never rejects a frequent one, whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.hashing import mixed, words
from telemetra.llm.storage import stored

LONGEST, LEAST_COUNT, TOP = 5, 100, 2000
#: One word in so many begins a chunk.
CHUNK_WORDS = 32
#: Size of the bit array of frequent phrases.
BITS = 1 << 25
#: Chunks are counted together up to this many characters.
TOGETHER = 1 << 21

_BREAKS, _LINE = b".,;:!?\n\x0b\x0c\r", ord("\n")
#: Lower-cases A-Z and writes every break as a line feed.
_PLAIN = bytes(_LINE if b in _BREAKS else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _tokens(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of all words, and the number of their line."""
    found = next(words(pa.array([text], pa.large_binary())))
    lines = np.flatnonzero(np.frombuffer(text, np.uint8) == _LINE)
    return found.hashes, found.starts, found.ends, np.searchsorted(lines, found.starts)


def _first_places(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def cut_chunks(documents: DataFrame, longest: int = LONGEST) -> DataFrame:
    """The dictionary: ``lang``, ``chunk``, ``own`` (its words but those of the next chunk) and ``n``, its frequency."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, texts, held = 0, [], 0
            for place in range(batch.num_rows):
                # One byte for another, so the text stays whole; a line feed ends each text.
                texts.append((batch.column(1)[place].as_py() or "").encode().translate(_PLAIN))
                held += len(texts[-1]) + 1
                if held >= TOGETHER or place == batch.num_rows - 1:
                    yield chunks(batch.column(0).slice(first, len(texts)), texts)
                    first, texts, held = place + 1, [], 0

    def chunks(langs: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        text = b"\n".join(texts)
        hashes, starts, ends, lines = _tokens(text)
        opens = _first_places(lines)
        begins = np.flatnonzero(opens | (hashes % np.uint64(CHUNK_WORDS) == 0))
        stops = np.append(begins[1:], len(hashes))[: len(begins)]
        pieces = np.append(np.flatnonzero(opens), len(hashes))
        piece_ends = pieces[np.searchsorted(pieces, begins, "right")] if len(begins) else begins
        shown = np.minimum(stops + longest - 1, piece_ends)
        places = zip(starts[begins].tolist(), ends[shown - 1].tolist(), strict=True)
        borders = np.cumsum([len(t) + 1 for t in texts])
        lang = langs.take(pa.array(np.searchsorted(borders, starts[begins], "right")))
        chunk = pa.array([text[a:b] for a, b in places], pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([lang, chunk, pa.array((stops - begins).astype(np.int32))], names=["lang", "chunk", "own"])

    chunked = documents.select(F.coalesce("lang", F.lit("und")), "text").mapInArrow(cut, "lang string, chunk string, own int")
    return chunked.groupBy("lang", "chunk", "own").agg(F.count("*").alias("n"))


def count_phrases(chunks: DataFrame, length: int, frequent: np.ndarray | None) -> DataFrame:
    """``lang``, ``phrase``, its ``hash`` and its count ``f``.

    Only phrases whose shorter parts may be in ``frequent``, the bits of phrases with one word less.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) >= TOGETHER:
                yield phrases(pa.Table.from_batches(held).combine_chunks())
                held = []
        if held:
            yield phrases(pa.Table.from_batches(held).combine_chunks())

    def phrases(table: pa.Table) -> pa.RecordBatch:
        langs = table["lang"].combine_chunks().dictionary_encode()
        codes = np.array([hash_of(name) for name in langs.dictionary.to_pylist()], dtype=np.uint64)[langs.indices.to_numpy()]
        text = b"\n".join(table["chunk"].cast(pa.binary()).to_pylist())
        hashes, starts, ends, lines = _tokens(text)
        singles = mixed(hashes + codes[lines])
        places = np.arange(len(hashes)) - np.flatnonzero(_first_places(lines))[lines]
        grams, shorter = singles, None
        for size in range(2, length + 1):
            shorter, grams = grams, mixed(grams[: len(singles) - size + 1] * np.uint64(3) + singles[size - 1 :]) if len(singles) >= size else singles[:0]
        count = len(grams)
        whole = (lines[:count] == lines[length - 1 :]) & (places[:count] < table["own"].to_numpy()[lines[:count]])
        if frequent is not None:
            bits = shorter % np.uint64(BITS)
            known = (frequent[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1
            whole &= known[:count] & known[1 : count + 1]
        chosen = np.flatnonzero(whole)
        values, firsts, inverse = np.unique(grams[chosen], return_index=True, return_inverse=True)
        total = np.bincount(inverse, table["n"].to_numpy()[lines[chosen]], minlength=len(values)).astype(np.int64)
        firsts = chosen[firsts]
        names = [b" ".join(text[a:b].split()) for a, b in zip(starts[firsts].tolist(), ends[firsts + length - 1].tolist(), strict=True)]
        lang = table["lang"].combine_chunks().take(pa.array(lines[firsts]))
        return pa.RecordBatch.from_arrays(
            [lang, pa.array(names, pa.binary()).cast(pa.string()), pa.array(values.view(np.int64)), pa.array(total)], names=["lang", "phrase", "hash", "f"]
        )

    def hash_of(name: str) -> int:
        return int.from_bytes(name.encode(), "little") * 0x9E3779B97F4A7C15 % (1 << 64)

    counted = chunks.select("lang", "chunk", "own", "n").mapInArrow(count, "lang string, phrase string, hash long, f long")
    return counted.groupBy("lang", "phrase", "hash").agg(F.sum("f").alias("f"))


def bits_of(phrases: DataFrame) -> np.ndarray:
    """The bit array of the phrases' hashes, as bytes.  The driver gets ``BITS`` / 32 numbers at most."""
    # A negative hash stands for its unsigned value, which has the same remainder by a power of two.
    place = F.floor(F.pmod("hash", F.lit(BITS)) / 32)
    packed = phrases.groupBy(place.alias("place")).agg(F.expr("bit_or(shiftleft(1L, CAST(pmod(hash, 32) AS INT)))").alias("bits")).toArrow()
    bits = np.zeros(BITS // 32, dtype="<u4")
    bits[packed["place"].to_numpy()] = packed["bits"].to_numpy()
    return bits.view(np.uint8)


def frequent_phrases(chunks: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and count ``f`` of all phrases of up to ``longest`` words with that count or more."""
    levels, known = [], None
    for length in range(1, longest + 1):
        found = stored(count_phrases(chunks, length, known).where(F.col("f") >= least_count))
        levels.append(found.select("lang", "phrase", F.lit(length).alias("size"), "f"))
        if length < longest:
            known = bits_of(found)
    return reduce(DataFrame.union, levels)


def mine_collocations(documents: DataFrame, top: int = TOP, longest: int = LONGEST, least_count: int = LEAST_COUNT) -> DataFrame:
    """The ``top`` phrases of every language by how much more often they occur than chance.

    ``documents`` has ``lang`` (NULL: ``und``) and ``text``.  A-Z are lower-cased; words are
    separated by spaces and tabs, and phrases don't cross punctuation or lines.  Each phrase of
    2 to ``longest`` words with a count ``a`` of ``least_count`` or more is cut in two where its
    ``score`` floor(1000 * a * n / (l * r)) is lowest; ``l`` and ``r`` are the counts of the parts
    and ``n`` that of all words.  Phrases that never occur outside a longer one are left out.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.  Ties go to the
    greater count, then to the phrase first in byte order.  Repeated rows count each time;
    without texts, or frequent phrases, there are no rows.
    """
    chunks = stored(cut_chunks(documents, longest))
    sizes = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("n"))
    phrases = stored(frequent_phrases(chunks, longest, least_count))
    candidates = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))
    part = lambda first, length: F.array_join(F.slice("words", first, length), " ")

    inside = candidates.where("size > 2").select("lang", F.explode(F.array(part(1, F.col("size") - 1), part(2, F.col("size") - 1))).alias("phrase"), "f")
    covered = inside.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    free = candidates.join(covered, ["lang", "phrase"], "left").where("longer IS NULL OR longer < f")

    counts = phrases.select("lang", "phrase", "f")
    cuts = free.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), "words", "size").select(
        "lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right")
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    wide = lambda column: F.col(column).cast("decimal(18,0)")
    exact = F.expr("CAST(1000 AS DECIMAL(4,0)) * a * n DIV (l * r)")
    scored = cuts.join(sizes, "lang").select("lang", "phrase", "k", *(wide(c).alias(c) for c in "alrn")).withColumn("score", exact.cast("long"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", *(F.col(c).cast("long").alias(c) for c in ("a", "l", "r", "n", "score")))
