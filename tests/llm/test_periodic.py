"""Periodic runs against a direct search of all periods."""

from __future__ import annotations

import random

from telemetra.llm.jobs import periodic_runs
from telemetra.llm.periodic import find_periodic_runs, find_runs
from tests.llm.brute import periodic_stretches


def made_texts(pick: random.Random) -> list[list[bytes]]:
    """Random words with stretches that repeat a few of them."""
    texts = []
    for _ in range(pick.randint(1, 6)):
        word = lambda kinds: b"%d" % pick.randrange(kinds)
        words = [word(pick.choice([1, 2, 3, 50])) for _ in range(pick.choice([0, 1, 5, 40, 300]))]
        for _ in range(pick.randint(0, 3)):
            period, kinds, place = pick.choice([1, 2, 5, 9, 12, 16, 17, 33, 64]), pick.choice([1, 2, 50]), pick.randint(0, len(words))
            part = [word(kinds) for _ in range(period)]
            words[place:place] = [part[i % period] for i in range(int(period * pick.choice([2, 3.9, 4, 4.1, 6])))]
        texts.append(words)
    return texts


def test_runs_match_a_search_of_all_periods():
    pick = random.Random(5)
    for _ in range(80):
        texts = made_texts(pick)
        assert find_runs(texts) == [periodic_stretches(words) for words in texts]


def test_collapsed_texts_and_odd_rows(spark):
    texts = [None, "", " \n", "a", "Buy now! " * 5, "so a b  a b\ta b a b a é", "x\xa0y " * 6, "w " * 30_000 + "end"]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(4, texts[4], 1), (None, "z " * 9, 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3)
    found = find_periodic_runs(frame).collect()
    assert len(found) == len(rows)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found}
    assert got == {
        0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([], "a"), 4: ([(0, 10, 2)], "Buy now!"), 5: ([(1, 9, 2)], "so a b é"),
        6: ([(0, 6, 1)], "x\xa0y"), 7: ([(0, 30_000, 1)], "w end"), None: ([(0, 9, 1)], "z"),
    }
    longest = {r.doc_id: r[1:6] for r in periodic_runs(frame).collect()}
    assert longest[4] == (1, 0, 10, 2, 5000) and longest[0] == (0, None, None, None, None)
    assert find_periodic_runs(frame.limit(0)).count() == 0
