"""Secrets in documents: fixed patterns, and strings that pass for random.

Passwords in assignments, access-key ids and long hex strings are found by
pattern.  Beyond them, every long token is tested for randomness in the encoding
it seems to have (hex, base32, base36 or base64).  A chi-squared test compares
its characters with a uniform alphabet, a runs test the order of high and low
characters, and a serial-correlation test each character with the next.

A token that is no secret fails one of them.  Tokens are dismissed at a
false-discovery rate set for each length class over the whole corpus, so that
only a small share of the dismissed can have been random.  Tokens too short for
the tests to tell are not considered.  All of it runs in Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.spans import SPAN, cut_at, identified, let, matches
from telemetra.llm.storage import stored

KINDS = ("assign", "access", "hex", "random")
KEYWORDS = "password|passwd|secret|token|api_?key"
PATTERNS = {
    "assign": rf"(?i:{KEYWORDS})[\"']?\x20*+[:=]\x20*+[\"']?[A-Za-z0-9+/_.=-]++",
    "access": r"AKIA[A-Z0-9]++",
    "hex": r"[0-9a-f]{16,}+",
}
_VALUE = rf"^(?i:{KEYWORDS})[\"']?\x20*[:=]\x20*[\"']?"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+"
#: Letters alone are tested only if capitals stand inside.  Long words in a single case
#: are left out, and with them random strings of such letters.
TESTED = "[0-9].*[A-Za-z]|[A-Za-z].*[0-9]|[a-z][A-Z]"
#: Share of random strings among the dismissed tokens.
FALSE_DISCOVERIES = 0.01
ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/-_="


def find_patterned(documents: DataFrame) -> DataFrame:
    """``row``, ``base`` spans by pattern, and ``tokens`` to be tested."""
    worded = F.col("text").rlike(f"(?i:{KEYWORDS})")
    cuts = identified(documents).select(
        "row",
        F.when(worded, cut_at("text", PATTERNS["assign"])).alias("assign"),
        F.when(F.col("text").contains("AKIA"), cut_at("text", PATTERNS["access"])).alias("access"),
        cut_at("text", PATTERNS["hex"]).alias("hex"),
        cut_at("text", TOKEN).alias("token"),
    )
    valid = {
        "assign": lambda s: F.length(F.regexp_replace(s["value"], _VALUE, "")) >= 12,
        "access": lambda s: F.length(s["value"]) >= 18,
        "hex": lambda s: F.lit(True),
    }
    none = F.array().cast(SPAN)
    kept = [F.coalesce(F.filter(F.when(F.col(k).isNotNull(), matches(F.col(k), k)), test), none) for k, test in valid.items()]
    mixed = F.filter(matches(F.col("token"), "random"), lambda s: s["value"].rlike(TESTED))
    return cuts.select("row", F.concat(*kept).alias("base"), mixed.alias("tokens"))


def alphabet(value: Column) -> Column:
    """Number of characters of the encoding that a token seems to have."""
    return (
        F.when(value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), 16)
        .when(value.rlike("^[A-Z2-7]+=*$"), 32)
        .when(value.rlike("^(?:[0-9a-z]+|[0-9A-Z]+)$"), 36)
        .otherwise(64)
    )


def upper_tail(deviation: Column) -> Column:
    """Chance that a standard normal value exceeds ``deviation``."""
    x = F.abs(deviation)
    t = 1 / (1 + 0.2316419 * x)
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-x * x / 2) / 2.5066282746310002 * series
    return F.when(deviation >= 0, tail).otherwise(1 - tail)


def randomness(tokens: DataFrame) -> DataFrame:
    """Add ``p``, the chance that a random string looks as uneven as ``value``."""
    letters = F.filter(F.split("value", ""), lambda c: (c != "") & (c != "="))
    codes = F.transform(letters, lambda c: F.position(c, F.lit(ALPHABET)).cast("double"))
    tokens = tokens.withColumn("codes", codes).withColumn("size", alphabet(F.col("value")).cast("double"))
    n = F.size("codes").cast("double")
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    squares = let(F.array_sort("codes"), lambda s: total(F.transform(F.array_distinct(s), lambda c: F.pow(F.size(F.filter(s, lambda x: x == c)).cast("double"), F.lit(2.0)))))
    tokens = tokens.select("*", n.alias("n"), (total(F.col("codes")) / n).alias("mean"), squares.alias("squares"))
    neighbours = F.zip_with(F.slice("codes", 1, F.size("codes") - 1), F.slice("codes", 2, F.size("codes")), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    mean = F.col("mean")
    spread = total(F.transform("codes", lambda c: (c - mean) * (c - mean)))
    products = total(F.transform(neighbours, lambda p: (p["a"] - mean) * (p["b"] - mean)))
    runs = 1 + F.size(F.filter(neighbours, lambda p: (p["a"] > mean) != (p["b"] > mean))).cast("double")
    high = F.size(F.filter("codes", lambda c: c > mean)).cast("double")
    tokens = tokens.select("*", spread.alias("spread"), products.alias("products"), runs.alias("runs"), high.alias("high"))
    n, size, high = F.col("n"), F.col("size"), F.col("high")
    chi = F.col("squares") * size / n - n
    # Wilson and Hilferty's cube root makes a chi-squared value nearly normal.
    free = size - 1
    uneven = (F.pow(F.greatest(chi, F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    expected = 1 + 2 * high * (n - high) / n
    deviation = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))
    ordered = F.abs(F.col("runs") - expected) / deviation
    serial = F.abs(F.col("products") / F.greatest("spread", F.lit(1e-9)) + 1 / n) * F.sqrt(n)
    least = F.least(upper_tail(uneven), 2 * upper_tail(ordered), 2 * upper_tail(serial))
    return tokens.withColumn("p", F.least(3 * least, F.lit(1.0)))


def dismissal_levels(tested: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Per length class, the largest ``p`` at which a token is dismissed.

    Benjamini and Hochberg's rule on counts per bin of log p, at most 400 bins
    to a class, so the number of tokens doesn't matter.
    """
    bins = tested.groupBy("length_class", "bin").agg(F.count("*").alias("n"), F.max("p").alias("p"))
    upto = F.sum("n").over(Window.partitionBy("length_class").orderBy(F.desc("bin")))
    everything = F.sum("n").over(Window.partitionBy("length_class"))
    ranked = bins.select("length_class", "p", upto.alias("rank"), everything.alias("all"))
    return ranked.where(F.col("p") <= rate * F.col("rank") / F.col("all")).groupBy("length_class").agg(F.max("p").alias("level"))


def find_secrets(documents: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of every document.

    ``base`` holds the spans found by pattern, by kind and then start; ``spans``
    adds the random strings, of kind ``random``, that lie in none of them.
    Positions count code points, end exclusive.  A NULL text counts as empty.
    Rows may repeat.
    """
    found = stored(find_patterned(documents))
    tokens = found.select("row", "base", F.explode("tokens").alias("span"))
    tokens = tokens.where(~F.exists("base", lambda s: (s["end"] > F.col("span.start")) & (s["start"] < F.col("span.end"))))
    tested = randomness(tokens.select("row", "span", F.col("span.value").alias("value"))).select(
        "row",
        "span",
        "p",
        F.least(F.floor(F.log2("n")), F.lit(10)).alias("length_class"),
        F.least(F.floor(-4 * F.log(F.greatest("p", F.lit(1e-43)))), F.lit(400)).alias("bin"),
    )
    tested = stored(tested)
    random = tested.join(dismissal_levels(tested, rate), "length_class", "left").where("level is null or p > level")
    more = random.groupBy("row").agg(F.array_sort(F.collect_set("span")).alias("more"))
    return found.join(more, "row", "left").select("row.doc_id", "base", F.concat("base", F.coalesce("more", F.array().cast(SPAN))).alias("spans"))
