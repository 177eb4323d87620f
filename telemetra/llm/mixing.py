"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are laid in a line in a fixed shuffled order and cut into
blocks of equal numbers of words.  Slot ``i`` of the mixture takes the fractional
part of ``i`` times the golden ratio, looks it up among the cumulated shares of
the sources, and gets the next block of that source.  Any stretch of the mixture
then holds the sources close to their shares.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.hashing import words
from telemetra.llm.storage import stored

BLOCK_WORDS = 4096
#: A source may be used this many times.
MOST_USES = 2
GOLDEN = 0.6180339887498949
#: Parts of a source or a schedule that are ordered separately.
PARTS = 4096


def word_counts(documents: DataFrame) -> DataFrame:
    """``row``, a number for each row, ``doc_id``, ``source`` and ``size``, the number of words.

    The numbers differ between calls; store the result before using it twice.
    """
    words_in = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", F.coalesce(words_in, F.lit(0)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_uses: float = MOST_USES) -> DataFrame:
    """``source``, ``source_size``, ``target`` and its ``place`` among all targets.

    ``weights`` repeat over the sources in code-point order, NULL last.  All
    targets sum to ``share`` of all words; a source stops at ``most_uses`` times
    its size, and the others share the excess by weight.  One row per source.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("number", F.row_number().over(everything) - 1)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("number") % len(weights) + 1).cast("int"))
    totals = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_uses))
    # Sources reach their limit in the order of most / weight.
    tightest = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before, after = tightest.rowsBetween(Window.unboundedPreceding, -1), tightest.rowsBetween(0, Window.unboundedFollowing)
    wanted = F.sum("source_size").over(Window.partitionBy()) * float(share)
    level = (wanted - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    totals = totals.withColumn("level", level).withColumn("free", F.col("most") > F.col("level") * F.col("weight"))
    level = F.first(F.when(F.col("free"), F.col("level")), ignorenulls=True).over(tightest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    totals = totals.withColumn("target", F.coalesce(F.least("most", level * F.col("weight")), F.col("most")))
    end = F.sum("target").over(everything)
    return totals.select("number", "source", "source_size", "target", (end - F.col("target")).alias("begin"), end.alias("end"))


def running_total(rows: DataFrame, group: str, part: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over a group's earlier rows, part by part.

    Parts are summed first, so no task orders more than one part of a group.
    """
    sums = rows.groupBy(group, part).agg(F.sum(value).alias("_sum"))
    earlier = F.sum("_sum").over(Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    sums = sums.select(group, part, F.coalesce(earlier, F.lit(0)).alias("_before"))
    within = F.sum(value).over(Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_within", F.coalesce(within, F.lit(0)))
    return rows.join(sums, [group, part]).withColumn(name, F.col("_before") + F.col("_within")).drop("_before", "_within", part)


def schedule(targets: DataFrame, slots: int, total: float) -> DataFrame:
    """``slot``, the ``number`` of its source and the ``block`` it takes there."""
    spark = targets.sparkSession
    cells = 1024
    points = spark.range(slots).select(F.col("id").alias("slot"), (F.col("id") * GOLDEN % 1.0).alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * cells))
    # Each source's stretch of [0, 1) is known in every cell that it touches.
    stretch = targets.where("target > 0").select("number", (F.col("begin") / total).alias("low"), (F.col("end") / total).alias("high"))
    stretch = stretch.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells))))
    drawn = points.join(stretch, "cell").where("point >= low and point < high")
    drawn = drawn.select("slot", "number", F.floor(F.col("slot") / 65536).alias("part"), F.lit(1).alias("one"))
    return running_total(drawn, "number", "part", ["slot"], "one", "block").drop("one")


def mix_sources(
    documents: DataFrame, weights: Sequence[float], share: float = 1.0, block_words: int = BLOCK_WORDS, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """The mixture as pieces of documents, and the sizes and targets behind it.

    Pieces: ``slot`` (place in the mixture), ``row``, ``doc_id``, ``first`` and
    ``last`` word (from 0, end exclusive) and ``use`` (0, then 1 for a repeat).  Slots that
    the schedule leaves over at its end come last, with a NULL slot.  Every
    source contributes its target, rounded to a word.

    Sizes: ``row``, ``doc_id``, ``size``, ``source_size`` and ``target`` of every
    document.  ``row`` links both tables, even where a ``doc_id`` repeats or is NULL.
    A NULL source is a source of its own; a document without words adds no piece.
    """
    sizes = stored(word_counts(documents))
    targets = stored(source_targets(sizes, weights, share))
    known = sizes.join(F.broadcast(targets) if targets.count() < 10_000 else targets, sizes["source"].eqNullSafe(targets["source"]))
    known = known.select("row", "doc_id", "size", "number", "source_size", "target")
    mark = F.xxhash64("doc_id", F.lit(seed))
    lined = known.where("size > 0").withColumn("mark", mark).withColumn("part", F.pmod(F.shiftright("mark", 20), F.lit(PARTS)))
    lined = running_total(lined, "number", "part", ["mark", "doc_id", "size", "row"], "size", "start")
    used = lined.withColumn("use", F.explode(F.sequence(F.lit(0), F.lit(MOST_USES - 1)))).withColumn("start", F.col("start") + F.col("use") * F.col("source_size"))
    used = used.withColumn("stop", F.least(F.col("start") + F.col("size"), F.round("target").cast("long"))).where("start < stop")
    block = F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("stop") - 1) / block_words)))
    pieces = used.withColumn("block", block).select(
        "number",
        "block",
        "row",
        "doc_id",
        "use",
        (F.greatest("start", F.col("block") * block_words) - F.col("start")).alias("first"),
        (F.least("stop", (F.col("block") + 1) * block_words) - F.col("start")).alias("last"),
    )
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    slots = schedule(targets, int(total / block_words) + 1 if total else 0, total or 1.0)
    return pieces.join(slots, ["number", "block"], "left").select("slot", "row", "doc_id", "first", "last", "use"), known.drop("number")


def cut_texts(pieces: DataFrame) -> DataFrame:
    """Replace ``text``, ``first`` and ``last`` by that range of the text's words.

    White space inside the range stays as it is.
    """
    names = [c for c in pieces.columns if c not in ("text", "first", "last")]

    def cut(batches):
        for batch in batches:
            texts = [None] * batch.num_rows
            for found in words(batch.column("text")):
                for row, (begin, end) in enumerate(zip(found.bounds[:-1], found.bounds[1:], strict=True), found.first_text):
                    first, last = begin + batch.column("first")[row].as_py(), min(begin + batch.column("last")[row].as_py(), end)
                    if first < last:
                        texts[row] = batch.column("text")[row].as_py().encode()[found.starts[first] : found.ends[last - 1]].decode()
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(texts, pa.string())], names=[*names, "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*names).schema.fields)
    return pieces.mapInArrow(cut, f"{schema}, text string")
