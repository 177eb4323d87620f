"""The corpus pipeline on documents without ids, or with shared ones."""

from __future__ import annotations

import random

import corpus_pipeline


def test_good_documents_need_no_id_of_their_own(spark, scratch):
    pick = random.Random(20)
    text = lambda: " ".join("".join(pick.choices("abcdefghijkl", k=4)) for _ in range(80))
    item = text()
    clean = [(None, text()), (None, text()), (7, text()), (7, text()), (8, text())]
    rows = [*clean, (None, clean[4][1]), (None, f"{item} {text()}"), (8, f"{text()} {item}")]
    tables = {
        "documents": ([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([], "doc_id long, quality int, toxic int"),
        "benchmark": ([("a", item)], "item_id string, text string"),
    }
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(f"{scratch}/{name}.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted((i or 0, t) for i, t in clean)
    mixed = corpus_pipeline.mix_to_weights(spark, docs, scratch).collect()
    assert {r.text[:20] for r in mixed} >= {t[:20] for _, t in clean}
