"""Prepare a document table for language-model training, in five stages.

Keep good text, drop near duplicates, drop documents that hold benchmark
passages, mask personal data, and mix the sources to their target weights.  Each
stage is a function of (spark, documents, folder of tables); what it returns is
written as Parquet and read back as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.decontaminate import find_benchmark_passages
from telemetra.llm.jobs import MIXTURE_SHARE, SOURCE_WEIGHTS, read_table
from telemetra.llm.mixing import cut_texts, mix_sources
from telemetra.llm.private import redact
from telemetra.llm.quality import resample_documents
from telemetra.llm.similarity import similar_documents
from telemetra.llm.storage import stored


def row_key(text_hash: Column) -> Column:
    """Tells rows apart that have no ``doc_id``, or share it, but not their text."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_hash)


def keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("row", row_key(F.xxhash64(F.coalesce("text", F.lit("")))))


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that importance resampling keeps."""
    sample = resample_documents(docs, read_table(spark, folder, "labels"))
    kept = sample.where("kept").select(row_key(F.col("text_hash")).alias("row"))
    return keyed(docs).join(kept, "row", "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of similar ones.

    Documents without an id come last.  Of rows that repeat both ``doc_id`` and text,
    one stays.
    """
    rows = keyed(docs)
    groups = similar_documents(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    firsts = rows.select("row", "doc_id").join(groups, "row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(firsts.select("first.row"), "row", "left_semi").dropDuplicates(["row"]).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any window of a benchmark item."""
    rows = keyed(docs)
    hits = find_benchmark_passages(rows.withColumn("doc_id", F.col("row")), read_table(spark, folder, "benchmark"))
    return rows.join(hits.where("n_hit > 0").select(F.col("doc_id").alias("row")), "row", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with identifiers replaced by their kind."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mixture: ``slot`` gives the order, ``text`` the words used."""
    rows = keyed(docs).dropDuplicates(["row"])
    pieces, _ = mix_sources(rows.withColumn("doc_id", F.col("row")), SOURCE_WEIGHTS, MIXTURE_SHARE)
    pieces = pieces.drop("row").withColumnRenamed("doc_id", "row").join(rows.select("row", "doc_id", "lang", "source", "text"), "row")
    return cut_texts(pieces.select("doc_id", "slot", "first", "last", "use", "lang", "source", "text"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
