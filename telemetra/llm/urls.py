"""URL filtering by pattern rules, each indexed by its rarest literal word.

A rule is a regular expression over the whole URL together with the literal words
that any match must contain.  The words' frequencies over all URLs choose the
rarest of them as the rule's key.  A URL's own words then fetch the few rules
that could match, and only those run their expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class HostRule(NamedTuple):
    """Allow or block a host, with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


class PatternRule(NamedTuple):
    """Block URLs that match ``pattern``; each match contains all ``words``."""

    pattern: str
    words: tuple[str, ...]


#: Common signs of gambling, pill, adult and download spam in host names or paths.
SPAM_PATTERNS = (
    PatternRule(r"://[^/?#]*\bcasino\b", ("casino",)),
    PatternRule(r"://[^/?#]*\bfree-bets?\b", ("free",)),
    PatternRule(r"://[^/?#]*\b(online|sports)-betting\b", ("betting",)),
    PatternRule(r"://[^/?#]*\bcheap-(pills|meds)\b", ("cheap",)),
    PatternRule(r"://[^/?#]*\bbuy-(viagra|cialis)\b", ("buy",)),
    PatternRule(r"://[^/?#]*\bpayday-loans?\b", ("payday",)),
    PatternRule(r"://[^/?#]*\bxxx\b", ("xxx",)),
    PatternRule(r"://[^/?#]*\bporn\b", ("porn",)),
    PatternRule(r"/wp-login\.php(?:[?#]|$)", ("wp", "login", "php")),
    PatternRule(r"/cgi-bin/", ("cgi", "bin")),
)


def lowered(text: F.Column | str) -> F.Column:
    """A-Z lower-cased, all else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` of ``url``; both are empty if it has no ``://``."""
    after = F.when(F.col("url").contains("://"), F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)).otherwise("")
    return pages.withColumn("_after", F.coalesce(after, F.lit(""))).select(
        *pages.columns,
        lowered(F.regexp_extract("_after", r"^[^/?#]*", 0)).alias("host"),
        F.regexp_extract("_after", r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )


def longest_host_rule(rules: Sequence[HostRule]) -> F.Column:
    """``rule`` and ``verdict`` of the longest rule that fits, or NULL.

    Longer hosts go first, then longer paths.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host), len(r.path))):
        fits = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
        found = F.when(fits & F.col("path").startswith(rule.path), F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def index_patterns(urls: DataFrame, patterns: Sequence[PatternRule]) -> DataFrame:
    """``word`` and ``pattern``: every pattern under its rarest word in ``urls``."""
    spark = urls.sparkSession
    listed = sorted({w for p in patterns for w in p.words})
    counts = urls.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, listed)))).alias("word")).groupBy("word").count()
    rules = spark.createDataFrame([(p.pattern, w) for p in patterns for w in p.words], "pattern string, word string")
    return (
        rules.join(counts, "word", "left")
        .groupBy("pattern")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word")).alias("rarest"))
        .select("pattern", F.col("rarest.word").alias("word"))
    )


def judge_urls(pages: DataFrame, rules: Sequence[HostRule], patterns: Sequence[PatternRule] = SPAM_PATTERNS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    A host rule decides where one fits; elsewhere a URL is blocked if any pattern
    matches and allowed otherwise.  A NULL url, or one without ``://``, has an
    empty host and path and is judged by the patterns alone.
    """
    parts = url_parts(pages.select("page_id", "url"))
    parts = parts.withColumn("words", F.array_distinct(F.split(lowered(F.coalesce("url", F.lit(""))), "[^a-z0-9]+")))
    index = index_patterns(parts, patterns)
    keyed = parts.where(longest_host_rule(rules).isNull()).select("url", F.explode("words").alias("word"))
    matched = keyed.join(F.broadcast(index), "word").where(F.expr("lower(url) rlike pattern")).select("url").distinct()
    matched = matched.withColumn("blocked", F.lit(True))
    return (
        parts.join(matched, "url", "left")
        .withColumn("found", longest_host_rule(rules))
        .select(
            "page_id",
            "host",
            "path",
            F.col("found.rule").alias("rule"),
            F.coalesce("found.verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"),
        )
    )
