"""Personal data in documents: fixed patterns, and identifiers found by context.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
They also serve as seeds.  The word before a seed is a context, and contexts and
the values they introduce form a graph over the whole corpus.  Scores pass to and
fro: a context is trusted by the share of its values that are known identifiers,
and a value by how far the contexts that introduce it are trusted on average.  Trusted contexts then reveal
identifiers that no pattern describes, such as account names.

All of it runs in Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.spans import SPAN, by_start, cut_at, identified, let, matches
from telemetra.llm.storage import stored

KINDS = ("email", "ip", "card", "phone", "other")
# A match may start where a run of its characters starts or where the last match
# ended (\G); possessive repeats keep the time linear in the text.
PATTERNS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (".", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
ROUNDS = 3
#: A trusted context introduces at least this many different seeds, and its
#: confidence is at least this high.
LEAST_SEEDS, LEAST_CONFIDENCE = 5, 0.6

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a right check digit."""

    def add(total, place):
        digit = F.substring(number, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$")
    if kind == "card":
        return let(digits(value), lambda d: F.when(F.length(d).between(13, 19), passes_luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(digits(value)).between(9, 15)
    return F.lit(True)


def find_patterned(documents: DataFrame) -> DataFrame:
    """``row``, ``base`` spans by pattern, and the ``seeds`` that they give.

    A seed is the word that a span begins in, with the word before it, both hashed.
    """
    texts = identified(documents)
    cuts = texts.select("row", "text", *(F.when(F.col("text").contains(sign), cut_at("text", p)).alias(k) for k, (sign, p) in PATTERNS.items()))
    none = F.array().cast(SPAN)

    def valid(kind: str) -> Column:
        found = F.when(F.col(kind).isNotNull(), matches(F.col(kind), kind))
        return F.coalesce(F.filter(found, lambda span: is_valid(kind, span["value"])), none)

    def seed(span: Column) -> Column:
        begin = F.greatest(span["start"] - 200, F.lit(0))
        before = F.substring(F.col("text"), (begin + 1).cast("int"), (span["start"] - begin).cast("int"))
        after = F.substring(F.col("text"), (span["start"] + 1).cast("int"), (span["end"] - span["start"] + 200).cast("int"))
        word = F.concat(F.regexp_extract(before, r"(\S*+)$", 1), F.regexp_extract(after, r"^(\S*)", 1))
        return F.struct(F.xxhash64(F.lower(F.regexp_extract(before, r"(?<!\S)(\S++)\s++\S*+$", 1))).alias("context"), F.xxhash64(word).alias("value"))

    found = cuts.select("row", "text", F.concat(*(valid(kind) for kind in PATTERNS)).alias("base"))
    return found.select("row", "base", F.transform("base", seed).alias("seeds"))


def words_in_context(documents: DataFrame) -> DataFrame:
    """``row``, hashed ``context`` and ``value``, and ``place`` of every word but the first.

    ``place`` counts the pieces between single white-space characters.
    """
    pieces = F.filter(F.transform(F.split("text", r"\s", -1), lambda word, i: F.struct(word.alias("word"), i.alias("place"))), lambda x: x["word"] != "")

    def follow(found: Column) -> Column:
        pair = lambda x, i: F.struct(F.xxhash64(F.lower(F.get(found, i - 1)["word"])).alias("context"), F.xxhash64(x["word"]).alias("value"), x["place"].alias("place"))
        return F.slice(F.transform(found, pair), 2, F.greatest(F.size(found) - 1, F.lit(0)))

    return identified(documents).select("row", F.explode(let(pieces, follow)).alias("pair")).select("row", "pair.*")


def trusted_contexts(edges: DataFrame) -> DataFrame:
    """Contexts that mostly introduce identifiers.

    ``edges`` has ``context``, ``value``, their number ``n`` and ``seed``, whether
    the value is a known identifier.
    """
    values = edges.groupBy("value").agg(F.max("seed").cast("double").alias("score"))
    for _ in range(ROUNDS):
        contexts = edges.join(values, "value").groupBy("context").agg(
            (F.sum(F.col("n") * F.col("score")) / (F.sum("n") + 1)).alias("confidence"), F.count_if("seed").alias("seeds")
        )
        contexts = stored(contexts.where(F.col("seeds") >= LEAST_SEEDS))
        mean = F.sum(F.col("n") * F.col("confidence")) / F.sum("n")
        values = edges.join(contexts, "context").groupBy("value").agg(F.when(F.max("seed"), 1.0).otherwise(mean).alias("score"))
    return contexts.where(F.col("confidence") >= LEAST_CONFIDENCE).select("context")


def spans_at(places: Column) -> Column:
    """Spans of the words of ``text`` at sorted ``places``, without final punctuation."""
    split = F.split("text", r"\s", -1)

    def locate(pieces: Column) -> Column:
        start = F.struct(F.lit(0).alias("place"), F.lit(0).cast("long").alias("at"), F.array().cast(SPAN).alias("spans"))

        def add(done, place):
            passed = F.slice(pieces, done["place"] + 1, place - done["place"])
            begin = done["at"] + F.length(F.array_join(passed, " ")) + F.when(place > done["place"], 1).otherwise(0)
            value = F.regexp_replace(F.get(pieces, place), r"[\p{Punct}]+$", "")
            span = F.struct(F.lit("other").alias("kind"), begin.alias("start"), (begin + F.length(value)).alias("end"), value.alias("value"), F.lit("").alias("before"))
            return F.struct(place.alias("place"), begin.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

        return F.aggregate(places, start, add, lambda done: done["spans"])

    return let(split, locate)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``base`` and ``spans`` of every document.

    ``base`` holds the spans found by pattern, by kind and then start; ``spans``
    adds those found by context, of kind ``other``.  Each span has its kind, start
    and end in code points, end exclusive, and its value.  Neighbouring matches
    of one kind don't overlap; a match that fails its check is dropped whole.  A
    NULL text counts as empty.  Rows may repeat; ``row`` holds the ``doc_id`` and a hash
    of the text.
    """
    found = stored(find_patterned(documents))
    seeds = stored(found.select(F.explode("seeds").alias("seed")).select("seed.*").distinct())
    # Only these can become trusted, so only the words after them are counted.
    candidates = stored(seeds.groupBy("context").count().where(F.col("count") >= LEAST_SEEDS).select("context"))
    known = seeds.select("value", F.lit(True).alias("known")).distinct()
    edges = words_in_context(documents).join(candidates, "context").groupBy("context", "value").agg(F.count("*").alias("n"))
    edges = stored(edges.join(known, "value", "left").select("context", "value", "n", F.coalesce("known", F.lit(False)).alias("seed")))
    trusted = stored(trusted_contexts(edges))
    # The texts are read again, since few of the words counted above follow a trusted context.
    places = words_in_context(documents).join(trusted, "context").groupBy("row").agg(F.array_sort(F.collect_set("place")).alias("places"))
    more = identified(documents).join(places, "row").select("row", spans_at(F.col("places")).alias("more")).dropDuplicates(["row"])
    apart = lambda span: (span["start"] < span["end"]) & ~F.exists("base", lambda s: (s["end"] > span["start"]) & (s["start"] < span["end"]))
    others = F.filter(F.coalesce("more", F.array().cast(SPAN)), apart)
    return found.join(more, "row", "left").select("row", "row.doc_id", "base", F.concat("base", others).alias("spans"))


def redact(documents: DataFrame) -> DataFrame:
    """The documents with each identifier in ``text`` replaced by ``[KIND]``.

    Overlapping spans are replaced once, by the kind of the first.  Other columns,
    and texts without personal data, stay as they are.
    """
    found = find_personal_data(documents).where(F.size("spans") > 0).select("row", "spans").dropDuplicates(["row"])
    packed = identified(documents.select("doc_id", "text", F.struct(*documents.columns).alias("all")), "all")
    joined = packed.join(found, "row", "left")
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    between = lambda first, end: F.substring(F.col("all.text"), (first + 1).cast("int"), (end - first).cast("int"))

    def add(done, span):
        kept = F.concat(done["text"], between(done["at"], span["start"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
        covered = F.struct(done["text"].alias("text"), F.greatest(done["at"], span["end"]).alias("at"))
        return F.when(span["start"] >= done["at"], F.struct(kept.alias("text"), span["end"].alias("at"))).otherwise(covered)

    finish = lambda done: F.concat(done["text"], between(done["at"], F.length("all.text")))
    replaced = F.aggregate(by_start(F.col("spans"), KINDS), start, add, finish)
    text = F.when(F.col("spans").isNull(), F.col("all.text")).otherwise(replaced).alias("text")
    return joined.select(*(text if c == "text" else F.col(f"all.`{c}`") for c in documents.columns))
