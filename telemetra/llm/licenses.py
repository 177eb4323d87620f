"""Licence texts in documents, by the relative positions of rare words.

Each licence has a template, the opening words of its usual notice.  Among a
template's words, those that the fewest documents hold are its rare words.  A
document is looked up by its rare words only: where several of them stand as far
apart as in the template, the template is aligned there.  A label also needs the
licence's key phrase in the document.  All of it runs in Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.spans import identified
from telemetra.llm.storage import stored
from telemetra.llm.urls import lowered

#: Phrases that name a licence wherever they stand.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Label: the notice's opening words and a phrase that a document must hold.
NOTICES = {
    "apache": (
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
        "apache license",
    ),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "redistribution and use",
    ),
    "cc-by": ("this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    "gpl": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
        "general public license",
    ),
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "permission is hereby granted",
    ),
    "mpl": ("this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
}
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rare words looked up per template, and the share of them that must align.
RARE_WORDS, LEAST_ALIGNED = 6, 0.6
#: Shorter words are never rare.
LEAST_LETTERS = 5


def starts_of(phrase: str) -> Column:
    """Places in ``words`` (from 0) where a phrase's words stand in a row."""
    parts = phrase.split()

    def here(place):
        found = F.lit(True)
        for step, part in enumerate(parts):
            found = found & (F.get("words", place + step) == part)
        return found

    return F.filter(F.sequence(F.lit(0), F.size("words") - 1), here)


def read_words(documents: DataFrame, notices: Mapping[str, tuple[str, str]]) -> DataFrame:
    """``row``, ``n_words``, places of all phrases and of template words."""
    listed = sorted({w for text, _ in notices.values() for w in text.split() if len(w) >= LEAST_LETTERS})
    documents = identified(documents).select("row", lowered("text").alias("text"))
    split = documents.select("row", F.col("text").rlike("|".join(listed + [p.split()[0] for p in PHRASES])).alias("any"), F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    able = F.col("any") & (F.size("words") > 0)

    def labelled(phrase: str, label: str) -> Column:
        return F.transform(starts_of(phrase), lambda at: F.struct(at.alias("at"), F.lit(label).alias("label")))

    base = F.concat(*(labelled(phrase, label) for phrase, label in PHRASES.items()))
    known = F.array(*map(F.lit, listed))
    template = F.filter(F.transform("words", lambda word, at: F.struct(at.alias("at"), word.alias("word"))), lambda x: F.array_contains(known, x["word"]))
    keys = F.filter(F.array(*(F.struct(F.lit(k).alias("label"), (F.size(starts_of(phrase)) > 0).alias("found")) for k, (_, phrase) in notices.items())), lambda x: x["found"])
    return split.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.when(able, base).alias("base"),
        F.when(able, template).alias("template"),
        F.when(able, F.transform(keys, lambda x: x["label"])).alias("keys"),
    )


def find_licenses(documents: DataFrame, notices: Mapping[str, tuple[str, str]] = NOTICES) -> DataFrame:
    """``doc_id``, ``n_words``, ``base``, ``labels`` and ``score`` per document.

    ``base`` lists the places (``at``, ``label``) of the licence phrases; ``labels``
    adds the licences whose notice aligns; ``score`` is the best share of rare
    words in place, or 1 with a phrase.  Words are runs of letters, digits and
    non-ASCII characters, A-Z lower-cased.  A NULL text counts as empty.
    Rows may repeat.
    """
    spark = documents.sparkSession
    read = stored(read_words(documents, notices))
    places = read.where(F.size("template") > 0).select("row", "keys", F.explode("template").alias("x")).select("row", "keys", "x.*")
    counts = places.select("row", "word").distinct().groupBy("word").count()
    postings = spark.createDataFrame(
        [(label, w, at) for label, (text, _) in notices.items() for at, w in enumerate(text.split()) if len(w) >= LEAST_LETTERS],
        "label string, word string, offset int",
    )
    rank = F.dense_rank().over(Window.partitionBy("label").orderBy(F.coalesce("count", F.lit(0)), "word"))
    rare = postings.join(counts, "word", "left").withColumn("rank", rank).where(F.col("rank") <= RARE_WORDS).select("label", "word", "offset")
    aligned = (
        places.join(F.broadcast(rare), "word")
        .where(F.array_contains("keys", F.col("label")))
        .groupBy("row", "label", (F.col("at") - F.col("offset")).alias("shift"))
        .agg((F.countDistinct("word") / RARE_WORDS).alias("share"))
        .groupBy("row")
        .agg(F.max("share").alias("share"), F.collect_set(F.when(F.col("share") >= LEAST_ALIGNED, F.col("label"))).alias("found"))
    )
    none = F.array().cast("array<string>")
    base = F.coalesce("base", F.array().cast("array<struct<at:int,label:string>>"))
    phrased = F.array_distinct(F.transform("base", lambda x: x["label"]))
    return read.withColumn("base", base).join(aligned, "row", "left").select(
        "row.doc_id",
        "n_words",
        "base",
        F.array_sort(F.array_union(phrased, F.coalesce("found", none))).alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.least(F.coalesce("share", F.lit(0.0)), F.lit(1.0))).alias("score"),
    )
