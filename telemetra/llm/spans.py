"""Positions of pattern matches in texts, in Spark's own expressions.

Patterns are matched from left to right without overlaps.  Positions count code
points from 0; ends are exclusive.  Patterns must not backtrack over long runs,
so that a text of any length takes time in proportion to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<kind:string,start:long,end:long,value:string,before:string>>"


def identified(documents: DataFrame, *others: str) -> DataFrame:
    """``row``, ``doc_id`` and ``text`` of every document, a NULL text as an empty one.  Then the ``others``.

    ``row`` tells documents apart that share a ``doc_id`` but not their text.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    return documents.select(F.struct("doc_id", F.xxhash64(text).alias("text")).alias("row"), "doc_id", text, *others)


def let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def cut_at(text: str, pattern: str) -> Column:
    """The matches of a pattern and the texts around them."""
    return F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps"))


def matches(cut: Column, kind: str) -> Column:
    """All matches in ``cut`` as spans, with up to 60 characters ``before`` each."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(done, place):
        gap, value = cut["gaps"][place], cut["found"][place]
        begin = done["at"] + F.length(gap)
        end = begin + F.length(value)
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), value.alias("value"), F.substring(gap, -60, 60).alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    places = F.sequence(F.lit(0), F.size(cut["found"]) - 1)
    return F.when(F.size(cut["found"]) > 0, F.aggregate(places, start, add, lambda done: done["spans"])).otherwise(F.array().cast(SPAN))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def by_start(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans in the order of their start, then of their kind as listed, then end."""
    rank = F.create_map(*(F.lit(x) for k, kind in enumerate(kinds) for x in (kind, k)))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("a"), rank[s["kind"]].alias("b"), s["end"].alias("c"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def of_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
