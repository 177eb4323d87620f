"""Benchmark passages, repeated passages, mixing, quality and URLs on small tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from telemetra.llm.decontaminate import find_benchmark_passages
from telemetra.llm.mixing import cut_texts, mix_sources
from telemetra.llm.outliers import judge_quality
from telemetra.llm.passages import repeated_passages
from telemetra.llm.quality import resample_documents
from telemetra.llm.urls import HostRule, PatternRule, judge_urls
from tests.llm.brute import benchmark_hits, shingles, text_counts

DOCUMENT = "doc_id long, text string, lang string, source string"


def sentence(pick: random.Random, length: int, letters: str = "abcdefghijkl") -> str:
    return " ".join("".join(pick.choices(letters, k=4)) for _ in range(length))


@pytest.mark.parametrize("most_windows", [500_000, 7])
def test_benchmark_hits_equal_all_comparisons(spark, most_windows):
    pick = random.Random(5)
    items = {"a": sentence(pick, 14), "b": sentence(pick, 12).upper(), "c": "Only, four-words here", "d": "", "e": None}
    items["f"] = items["a"]
    texts = [None, "", "x", "only four words", "say: ONLY four words here!", sentence(pick, 300)]
    texts += [f"{sentence(pick, n)} {items['a']}. {items['b']} {sentence(pick, 2000)}" for n in (0, 3, 40)]
    texts += [" ".join(items["a"].split()[2:12]), " ".join(items["a"].split()[2:11])]
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, items int")
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    rows = find_benchmark_passages(documents, benchmark, most_windows=most_windows).collect()
    assert {r.doc_id: (r.n_hit, r["items"]) for r in rows} == {i: benchmark_hits(t, items) for i, t in enumerate(texts)}
    assert find_benchmark_passages(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert find_benchmark_passages(documents.limit(0), benchmark).count() == 0


def test_repeated_passages_stay_once(spark):
    pick = random.Random(6)
    passage = sentence(pick, 80)
    texts = [sentence(pick, pick.randrange(5, 200)) for _ in range(30)] + [None, "", "a b"]
    holders = {3: 0, 9: 17, 21: 4}
    for doc, at in holders.items():
        found = texts[doc].split()
        texts[doc] = " ".join([*found[:at], passage, *found[at:]])
    rows = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows} == {9, 21}
    for r in rows:
        start = min(holders[r.doc_id], len(texts[r.doc_id].split()) - 80)
        assert list(r.kept_in) == [3]
        assert (r.first, r["last"]) == (start, start + 80)
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_edited_passages_are_found_to_their_borders(spark):
    pick = random.Random(16)
    rows, expected = [], {}
    for i in range(120):
        passage = sentence(pick, pick.choice((51, 60, 80))).split()
        copy = list(passage)
        if i % 3:
            copy[pick.randrange(5, len(copy) - 5)] = "edited"
            assert len(shingles(" ".join(copy)) & shingles(" ".join(passage))) >= 0.8 * len(shingles(" ".join(copy)) | shingles(" ".join(passage)))
        # An earlier text shares only the middle of the passage.
        middle = passage[15:40] if i % 2 else []
        for doc, held in ((i, middle), (1000 + i, passage), (2000 + i, copy)):
            before = sentence(pick, pick.randrange(30, 90), "mnopqrstuvwx").split()
            rows.append((doc, " ".join([*before, *held, *sentence(pick, 40, "mnopqrstuvwx").split()])))
            expected[doc] = len(before), len(before) + len(held)
    found = {r.doc_id: (r.first, r["last"]) for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {d: p for d, p in found.items() if d >= 2000} == {d: p for d, p in expected.items() if d >= 2000}
    assert {d: p for d, p in found.items() if d < 2000} == {1000 + i: (expected[1000 + i][0] + 15, expected[1000 + i][0] + 40) for i in range(1, 120, 2)}


def test_mixture_reaches_its_targets(spark):
    pick = random.Random(7)
    sources = ["a"] * 40 + ["b"] * 200 + ["c"] * 5 + [None] * 20
    rows = [(i, None if i % 50 == 7 else sentence(pick, pick.randrange(0, 300)), "en", s) for i, s in enumerate(sources)]
    documents = spark.createDataFrame(rows, DOCUMENT)
    pieces, sizes = mix_sources(documents, (5, 2, 1), 1.5, block_words=64)
    size = {i: len((t or "").split()) for i, t, _, _ in rows}
    assert {r.doc_id: r["size"] for r in sizes.collect()} == size
    taken = dict.fromkeys(size, 0)
    for r in (found := pieces.collect()):
        assert 0 <= r.first < r["last"] <= size[r.doc_id]
        taken[r.doc_id] += r["last"] - r.first
    assert all(taken[i] <= 2 * size[i] for i in size)
    targets = {r.source: (r.target, r.source_size) for r in sizes.join(documents.select("doc_id", "source"), "doc_id").collect()}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(size.values()))
    for source, (target, whole) in targets.items():
        assert target <= 2 * whole
        assert sum(n for i, n in taken.items() if sources[i] == source) == pytest.approx(target, abs=1)
    assert sorted(map(tuple, found)) == sorted(map(tuple, pieces.collect())) if all(r.slot is not None for r in found) else True
    texts = cut_texts(pieces.join(documents.select("doc_id", "text"), "doc_id"))
    assert sum(len(r.text.split()) for r in texts.collect()) == sum(taken.values())
    assert mix_sources(documents.limit(0), (1,))[0].count() == 0


def test_resampling_tells_good_text_from_bad(spark):
    pick = random.Random(8)
    rows = [(i, sentence(pick, 150, "abcd" if i % 4 else "wxyz"), "en", "s") for i in range(400)] + [(1000, None, None, None), (1001, "", None, None), (None, "x", None, None)]
    documents = spark.createDataFrame(rows, DOCUMENT)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(200)] + [(None, 1, 0), (5, None, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in resample_documents(documents, labels).collect()}
    held_out = range(200, 400)
    assert sum(kept[i] == (i % 4 > 0) for i in held_out) >= 190
    assert resample_documents(documents, labels, keep=50).where("kept").count() == 50
    assert resample_documents(documents, labels.limit(0)).count() == len(rows)
    assert resample_documents(documents.limit(0), labels).count() == 0


def test_quality_counts_and_outliers(spark):
    pick = random.Random(9)
    texts = [sentence(pick, pick.randrange(60, 200)) for _ in range(300)]
    odd = [None, "", "\n\n", "a b", "a a a a a", "same line\nsame line\n\nsame line \n" * 30, "# $ % " * 100, "é ü ñ " * 40]
    shouted = [" ".join(f"{w.upper()}#|" for w in t.split()) for t in texts[:3]]
    rows = [(i, t, "en" if i % 2 else None, "s") for i, t in enumerate(texts + odd + shouted)]
    documents = spark.createDataFrame(rows, DOCUMENT)
    found = {r.doc_id: r for r in judge_quality(documents).collect()}
    assert len(found) == len(rows)
    for i, text, _, _ in rows:
        expected = text_counts(text)
        assert {k: found[i][k] for k in expected} == expected
        failed = expected["n_words"] < 50 or 2 * expected["n_repeat_words"] > expected["n_words"]
        assert found[i].base_failed == failed
        assert not (failed and found[i].kept)
    assert sum(found[i].kept for i in range(300)) >= 297
    assert not any(found[i].kept for i in range(308, 311))
    assert judge_quality(documents.limit(0)).count() == 0


def test_small_groups_are_judged_by_their_language(spark):
    pick = random.Random(19)
    text = lambda: sentence(pick, pick.randrange(60, 200))
    shout = lambda: " ".join(f"{w.upper()}#|" for w in text().split())
    rows = [(i, text(), "en", "s") for i in range(200)] + [(200 + i, shout(), "de", "s") for i in range(200)]
    rows += [(1000, text(), "en", "t"), (1001, shout(), "en", "t"), (1002, shout(), "en", "t"), (1003, shout(), "de", "t")]
    found = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, DOCUMENT)).where("doc_id >= 1000").collect()}
    assert found == {1000: True, 1001: False, 1002: False, 1003: True}


def test_urls(spark):
    rules = [HostRule("allow", "org", "/"), HostRule("block", "example.org", "/es/"), HostRule("block", "com", "/de/")]
    patterns = [PatternRule(r"://[^/?#]*\bcasino\b", ("casino",)), PatternRule("/cgi-bin/", ("cgi", "bin"))]
    urls = {
        "http://WWW.Example.org/es/1?x=/en/": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://a.com/de/x#y": ("a.com", "/de/x", "com/de/", "block"),
        "https://a.com?/de/": ("a.com", "", None, "allow"),
        "https://best-casino.net/": ("best-casino.net", "/", None, "block"),
        "https://a.net/cgi-bin/x": ("a.net", "/cgi-bin/x", None, "block"),
        "https://casinos.net/bin/cgi": ("casinos.net", "/bin/cgi", None, "allow"),
        "nothing": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*urls, *urls])], "page_id long, url string").withColumn("words", F.lit(1))
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules, patterns).collect()}
    assert found == dict(enumerate([*urls.values(), *urls.values()]))
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_rows_that_share_an_id_are_judged_and_mixed_apart(spark):
    pick = random.Random(10)
    rows = [(i, sentence(pick, 80), "en", "s") for i in range(120)]
    rows += [(7, "short", "en", "s"), (7, sentence(pick, 90), "en", "t"), (None, sentence(pick, 70), "en", "s"), (None, None, None, None)]
    documents = spark.createDataFrame(rows, DOCUMENT)
    judged = judge_quality(documents).collect()
    assert sorted(r.n_words for r in judged) == sorted(len((t or "").split()) for _, t, _, _ in rows)
    assert all(r.kept == (not r.base_failed) for r in judged)
    pieces, sizes = mix_sources(documents, (5, 2, 1), 1.5, block_words=64)
    size = {r.row: r["size"] for r in sizes.collect()}
    assert len(size) == len(rows)
    taken = dict.fromkeys(size, 0)
    for r in pieces.collect():
        taken[r.row] += r["last"] - r.first
    assert all(taken[row] <= 2 * size[row] for row in size)
    assert sum(taken.values()) == pytest.approx(1.5 * sum(size.values()), abs=3)
