"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from telemetra.llm.components import components
from telemetra.llm.similarity import similar_documents
from telemetra.llm.trie import PrefixTree
from tests.llm.brute import shingles, smallest_reachable


def similar(one: set, other: set) -> bool:
    return bool(one and other) and 100 * len(one & other) >= 80 * len(one | other)


def varied_texts(count: int, seed: int = 1) -> list[str | None]:
    """Made-up texts: families of edited copies, shared passages and odd rows."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choices("abcdefgh", k=3))
    passage = [word() for _ in range(30)]
    texts: list[str | None] = [None, "", "  \n", "one", "ONE", "one two", "x " * 40, "x " * 41]
    originals = [[word() for _ in range(pick.randrange(20, 150))] for _ in range(count // 12)]
    while len(texts) < count:
        text = list(pick.choice(originals))
        for _ in range(pick.randrange(5)):
            text[pick.randrange(len(text))] = word()
        if pick.random() < 0.2:
            text[5:5] = passage
        texts.append((" " if pick.random() < 0.9 else "\n").join(text))
    return texts


def test_prefix_tree_finds_all_links():
    pick = np.random.default_rng(3)
    sets = []
    for _ in range(40):
        base = pick.integers(0, 400, pick.integers(1, 60))
        sets += [np.unique(np.concatenate([base, pick.integers(0, 400, pick.integers(0, 5))])) for _ in range(6)]
    found = PrefixTree(sets, np.zeros(len(sets), int)).link(np.zeros(len(sets), int), at_once=7)
    expected = smallest_reachable({i: set(s.tolist()) for i, s in enumerate(sets)}, similar)
    assert found.tolist() == [expected[i] for i in range(len(sets))]


@pytest.mark.parametrize("block_shingles", [400_000, 3_000])
def test_components_equal_all_pairs(spark, block_shingles):
    texts = varied_texts(300)
    documents = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component string")
    rows = similar_documents(documents, block_shingles=block_shingles).collect()
    sets = {i * 3: shingles(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.component_id for r in rows} == smallest_reachable(sets, similar)
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}
    assert len(rows) == len(texts)


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100 + i, 160) for i in range(60)] + [(7, 7), (None, 3), (3, None), (1, 0)]
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.member: r.component for r in rows} == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 161)}
