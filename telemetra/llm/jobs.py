"""The corpus operators over a folder of tables, as functions of (spark, folder).

Each job reads its tables whole and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm import credentials, private
from telemetra.llm.chat import format_conversations, read_windows
from telemetra.llm.collocations import mine_collocations
from telemetra.llm.decontaminate import find_benchmark_passages
from telemetra.llm.licenses import find_licenses
from telemetra.llm.mixing import mix_sources
from telemetra.llm.outliers import judge_quality
from telemetra.llm.passages import repeated_passages
from telemetra.llm.periodic import find_periodic_runs
from telemetra.llm.quality import resample_documents
from telemetra.llm.similarity import similar_documents as join_similar_documents
from telemetra.llm.spans import by_start, of_kind, written
from telemetra.llm.urls import HostRule, judge_urls
from telemetra.session import prepare_session, table_path

#: Sites to allow or block before the spam patterns are asked.
HOST_RULES = (
    HostRule("allow", "org", "/"),
    HostRule("block", "example.org", "/es/"),
    HostRule("block", "example.org", "/en/1"),
    HostRule("allow", "com", "/fr/"),
    HostRule("block", "com", "/de/"),
)
#: Weights of the sources in code-point order, repeating, and the mixture's size
#: as a share of all words.
SOURCE_WEIGHTS, MIXTURE_SHARE = (5, 2, 1), 1.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare_session(spark).read.parquet(table_path(folder, name))


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document, and whether the sample keeps it."""
    return resample_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")).drop("text_hash")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near duplicates of every document."""
    return join_similar_documents(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = private.find_personal_data(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *(of_kind("base", kind).alias(f"n_{kind}") for kind in private.PATTERNS),
        digest(written(F.col("base"))).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that a benchmark item's windows cover."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        digest(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mixture of all sources takes from every document."""
    pieces, sizes = mix_sources(read_table(spark, folder, "documents"), SOURCE_WEIGHTS, MIXTURE_SHARE)
    taken = pieces.groupBy("row").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    return sizes.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def secret_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = credentials.find_secrets(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *(of_kind("base", kind).alias(f"n_{kind}") for kind in credentials.PATTERNS),
        digest(written(by_start(F.col("base"), credentials.KINDS))).alias("base_sha256"),
        written(by_start(F.col("spans"), credentials.KINDS)).alias("spans"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    found = find_licenses(read_table(spark, folder, "documents"))
    places = F.transform("base", lambda x: x["at"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("base", lambda x: x["label"]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, and by which host rule."""
    return judge_urls(read_table(spark, folder, "pages"), HOST_RULES)


def passages_to_remove(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that repeat across documents, except where each stays."""
    return repeated_passages(read_table(spark, folder, "documents"))


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether the rules keep it."""
    return judge_quality(read_table(spark, folder, "documents"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """What the training windows of every conversation say when they are read back."""
    windows = read_windows(format_conversations(conversations))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = windows.select(
        "conv_id", F.size("turns").alias("n"), F.length("text").alias("chars"),
        F.struct("part", "window", said.alias("said"), F.array_join("learned", "").alias("learned")).alias("piece"),
    )
    joined = lambda field: F.array_join(F.transform("pieces", lambda p: p[field]), "")
    whole = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.array_sort(F.collect_list("piece")).alias("pieces"), F.sum("chars").alias("formatted_chars"))
    return whole.withColumn("learned", joined("learned")).select(
        "conv_id", "n_turns", digest(joined("said")).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"), "formatted_chars",
    )


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its longest run, and digests of all runs and of the collapsed text."""
    order = lambda run: F.struct((-run["length"]).alias("shorter"), run["start"], run["period"])
    found = find_periodic_runs(documents).withColumn("longest", F.array_min(F.transform("runs", order)))
    length, period = -F.col("longest")["shorter"], F.col("longest")["period"]
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest")["start"].alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), digest(lines).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"),
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language that stand together far more often than by chance."""
    return mine_collocations(read_table(spark, folder, "documents"))
