"""Training windows of made-up conversations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from telemetra.llm.chat import format_conversations, read_windows
from telemetra.llm.jobs import formatted_conversations

SCHEMA = "conv_id long, turn long, role string, text string, window string"


@pytest.fixture(scope="module")
def rows():
    """Made-up turns, some of which hold control strings."""
    pick = random.Random(3)
    parts = ["<|end|>\n", "<\\|user|>\n", "</s>", "<\\\\s>", "[INST]", "[\\/INST]", "<<SYS>>", "\\", "é😀", "a b", "\n", "<", "|"]
    made = [(8, None, None, None), (8, 0, "user", None), (9, 0, "assistant", ""), (9, 0, "assistant", ""), (9, 1, "a|>\n b", "x" * 5000)]
    for conversation in range(8):
        for turn in range(pick.randint(1, 40)):
            role = "system" if turn == 0 and conversation % 2 else ("user", "assistant")[turn % 2]
            made.append((conversation, turn, role, "".join(pick.choices(parts, k=pick.randint(0, 60)))))
    return made


def test_windows_hold_every_turn_once(spark, rows):
    turns = spark.createDataFrame([(*r, "w") for r in rows], SCHEMA).repartition(3)
    found = read_windows(format_conversations(turns, budget=100, history=30)).orderBy("conv_id", "part", "window").collect()
    said, learned, expected = defaultdict(list), defaultdict(list), defaultdict(list)
    for w in found:
        said[w.conv_id] += [(t.role, t.text) for t in w.turns]
        learned[w.conv_id] += w.learned
        assert w.n_tokens <= 100 or len(w.turns) == 1
        assert w.n_repeated <= 31
    for conversation, _, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        expected[conversation].append((role or "", text or ""))
    assert said == expected
    assert learned == {c: [text for role, text in turns if role == "assistant"] for c, turns in expected.items()}


def test_windows_repeat_the_system_turn_and_limited_history(spark):
    turns = [(1, 0, "system", "be kind", 10, "w")] + [(1, i, ("assistant", "user")[i % 2], f"turn {i}", 20, "w") for i in range(1, 9)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, count long, window string")
    found = format_conversations(frame, budget=100, history=45, tokens="count").orderBy("window").collect()
    shown = [[piece.split("\n", 1)[1] for piece in w.text.split("<|end|>\n")[:-1]] for w in found]
    assert shown == [
        ["be kind", "turn 1", "turn 2", "turn 3", "turn 4"],
        ["be kind", "turn 3", "turn 4", "turn 5", "turn 6"],
        ["be kind", "turn 5", "turn 6", "turn 7", "turn 8"],
    ]
    assert [(w.n_repeated, w.n_tokens) for w in found] == [(0, 90), (3, 90), (3, 90)]
    assert [[w.text[s.start : s.end] for s in w.loss] for w in found] == [["turn 2", "turn 4"], ["turn 6"], ["turn 8"]]


def test_no_conversations(spark):
    assert formatted_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
