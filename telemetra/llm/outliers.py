"""Quality rules: fixed limits, and robust multivariate outliers.

Each document becomes a vector of transformed text statistics.  Within its
language and source, the minimum-covariance-determinant estimate finds the centre
and spread of the bulk of the documents: start from medians, keep the nearest
three quarters, estimate again, and repeat.  Documents far from the centre by
Mahalanobis distance are rejected.

The sums behind each estimate are ordinary aggregates, and the distances come from
a Cholesky factor written out in column expressions, so a group may have any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.spans import let
from telemetra.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
STATISTICS = ("length", "symbols", "repeats", "lines", "letters")
#: Share of a group that its estimate rests on, and estimation steps.
BULK, STEPS = 0.75, 3
#: Smaller groups are judged by the estimate over all documents of their language,
#: or over all documents if these are fewer too.
LEAST_GROUP = 100
#: Squared distance, far beyond the 0.9999 quantile of a normal bulk (25.7).
MOST_DISTANCE = 80.0
#: Least variance of a statistic, so that a constant one doesn't reject all else.
LEAST_VARIANCE = 0.01


def repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur twice or more in ``words``."""
    places = F.sequence(F.lit(0), F.size(words) - 3)
    hashed = F.transform(places, lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("window"), i.alias("at")))

    def covered(found):
        same = lambda x, other: F.coalesce(x["window"] == F.get(found, other)["window"], F.lit(False))
        again = F.filter(found, lambda x, i: same(x, i - 1) | same(x, i + 1))
        at = F.array_sort(F.transform(again, lambda x: x["at"]))
        return let(at, lambda a: F.aggregate(F.transform(a, lambda x, i: F.least(F.coalesce(F.get(a, i + 1) - x, F.lit(3)), F.lit(3))), F.lit(0), lambda s, x: s + x))

    return F.when(F.size(words) >= 4, let(F.array_sort(hashed), covered)).otherwise(0)


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and counts over each whole text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = documents.select("doc_id", "lang", "source", text.alias("text")).select("*", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    counted = split.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").alias("n_words"),
        F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")).alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.length(F.regexp_replace("text", r"[^A-Z]+", "")).alias("capitals"),
    )
    return counted.select("doc_id", "lang", "source", *(F.col(c).cast("long").alias(c) for c in counted.columns[3:]))


def transformed(counts: DataFrame) -> DataFrame:
    """Add the statistic vector, scaled so that ordinary text varies by about one."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return counts.select(
        "*",
        F.log1p("n_words").alias("length"),
        (F.sqrt(F.col("n_symbols") / words) * 10).alias("symbols"),
        (F.sqrt(F.col("n_repeat_words") / words) * 4).alias("repeats"),
        F.log1p("n_dup_lines").alias("lines"),
        (F.sqrt(F.col("capitals") / chars) * 10).alias("letters"),
    )


def distance(values: Sequence[Column], mean: Sequence[Column], covariance: dict[tuple[int, int], Column]) -> Column:
    """Squared Mahalanobis distance, by forward substitution through ``factor``."""
    solved: list[Column] = []
    for i, value in enumerate(values):
        rest = value - mean[i]
        for j in range(i):
            rest = rest - covariance[i, j] * solved[j]
        solved.append(rest / covariance[i, i])
    total = solved[0] * solved[0]
    for x in solved[1:]:
        total = total + x * x
    return total


def estimate(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Mean ``m0``.. and Cholesky factor ``l00``, ``l10``.. of each group."""
    size = len(STATISTICS)
    sums = [F.avg(name).alias(f"m{i}") for i, name in enumerate(STATISTICS)]
    sums += [F.covar_pop(STATISTICS[i], STATISTICS[j]).alias(f"c{i}{j}") for i in range(size) for j in range(i + 1)]
    found = rows.groupBy(*groups).agg(*sums)
    for i in range(size):  # a column at a time, each from those before it
        for j in range(i + 1):
            value = F.col(f"c{i}{j}") + (LEAST_VARIANCE if i == j else 0)
            for k in range(j):
                value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            value = F.sqrt(F.greatest(value, F.lit(LEAST_VARIANCE))) if i == j else value / F.col(f"l{j}{j}")
            found = found.withColumn(f"l{i}{j}", value)
    return stored(found.drop(*(f"c{i}{j}" for i in range(size) for j in range(i + 1))))


def measured(rows: DataFrame, estimates: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``rows`` with their squared ``distance`` from their group's centre."""
    size = len(STATISTICS)
    joined = rows.drop("distance").join(estimates, list(groups))
    factor = {(i, j): F.col(f"l{i}{j}") for i in range(size) for j in range(i + 1)}
    far = distance([F.col(s) for s in STATISTICS], [F.col(f"m{i}") for i in range(size)], factor)
    return joined.select(*rows.drop("distance").columns, far.alias("distance"))


def robust_distances(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Squared distance of each row from the bulk of its group."""
    centres = rows.groupBy(*groups).agg(*(F.percentile_approx(s, 0.5, 1000).alias(f"m{i}") for i, s in enumerate(STATISTICS)))
    away = sum((F.abs(F.col(s) - F.col(f"m{i}")) for i, s in enumerate(STATISTICS)), F.lit(0.0))
    near = rows.join(centres, list(groups)).select(*rows.columns, away.alias("distance"))
    for _ in range(STEPS):
        cuts = near.groupBy(*groups).agg(F.percentile_approx("distance", BULK, 1000).alias("cut"))
        bulk = near.join(cuts, list(groups)).where("distance <= cut")
        near = measured(rows, estimate(bulk, groups), groups)
    # Leaving out the tails makes the spread too small; the median distance of a
    # normal bulk, 4.35 for five statistics, sets the scale.
    scale = near.groupBy(*groups).agg(F.greatest(F.percentile_approx("distance", 0.5, 1000) / 4.35, F.lit(1.0)).alias("scale"))
    return near.join(scale, list(groups)).withColumn("distance", F.col("distance") / F.col("scale")).drop("scale")


def judge_quality(documents: DataFrame, most_distance: float = MOST_DISTANCE) -> DataFrame:
    """Counts, ``base_failed``, ``distance`` and ``kept`` of every document.

    ``base_failed``: under 50 words, or over half of them in repeated three-word
    windows.  Others are kept unless their distance exceeds ``most_distance``.
    NULL languages and sources form groups of their own.  A NULL text has no
    words.
    """
    counts = transformed(text_statistics(documents))
    group = F.struct(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), F.col("source").isNull().alias("none"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = stored(counts.withColumn("base_failed", failed).withColumn("group", F.xxhash64(group)).withColumn("language", F.xxhash64(group["lang"])))
    judged = rows.where("not base_failed")
    groups = judged.groupBy("group", "language").agg(F.count("*").alias("n"))
    languages = groups.groupBy("language").agg(F.sum("n").alias("of_language"))
    level = F.when(F.col("n") >= LEAST_GROUP, F.col("group")).when(F.col("of_language") >= LEAST_GROUP, F.col("language")).otherwise(0)
    groups = stored(groups.join(languages, "language").select("group", level.alias("judged_by")))
    # Each document counts in every estimate that it belongs to and that is needed.
    levels = judged.withColumn("level", F.explode(F.array("group", "language", F.lit(0).cast("long"))))
    levels = stored(levels.join(groups.select(F.col("judged_by").alias("level")).distinct(), "level"))
    near = robust_distances(levels, ["level"]).join(groups, "group").where("level = judged_by")
    return near.unionByName(rows.where("base_failed"), allowMissingColumns=True).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= most_distance)).alias("kept"),
    )
