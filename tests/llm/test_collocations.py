"""Collocations against plain counts of all phrases."""

from __future__ import annotations

import random

import pytest

from telemetra.llm.collocations import mine_collocations
from tests.llm.brute import collocations


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(11)
    vocabulary = ["the", "The", "of", "New", "york", "city", "é", "ÉA", "x-1", " ", "state"]
    joints = [" ", " ", " ", " ", "  ", "\t", ", ", ".\n", "\r", " \x0b"]
    text = lambda: "".join(pick.choice(vocabulary) + pick.choice(joints) for _ in range(pick.randint(0, 400)))
    made = [(i, text(), pick.choice(["en", "en", "de", None])) for i in range(60)]
    passage = "once upon a time there was a phrase " * 3
    return made + [(100 + i, passage, "en") for i in range(12)] + [(200, None, "en"), (201, "", "fr"), (202, "rare", "fr"), (None, "of of " * 3000, None)]


@pytest.mark.parametrize(("least", "top"), [(5, 2000), (30, 7)])
def test_collocations_match_plain_counts(spark, rows, least, top):
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, n int").repartition(5)
    found = sorted(map(tuple, mine_collocations(frame, top=top, least_count=least).collect()))
    assert found == collocations([(lang, text) for _, text, lang in rows], least, top)
    assert found


def test_no_documents(spark):
    assert mine_collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
