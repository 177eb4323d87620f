"""Conversations as training windows within a budget of tokens.

Each turn is marked with its role, and control strings inside its text are escaped,
so that no text can pass for a marker.  Prefix sums of the turns' tokens then choose
spans of whole turns that fit the budget.  Every window repeats the conversation's
system turn and the last turns before its own, up to ``history`` tokens.  The
assistant's texts are the targets.  Repeated ones are masked, so each is learned once.

All of it runs in Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.spans import let

BUDGET, HISTORY = 2048, 512
#: Code points that count as one token, where no counts are given.
TOKEN_CHARS = 4
#: Budgets' worth of tokens that are put together at once.  A longer conversation is
#: cut into parts of this length, and no history is repeated across their borders.
PART = 256
END = "<|end|>\n"
#: What follows the first character of a control string: markers of this and of other
#: common templates.
_REST = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """A text in which a backslash follows the first character of each control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_REST}", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_REST}", "$1$2")


def _marked_turns(conversations: DataFrame, budget: int, tokens: str | None) -> DataFrame:
    """Turns in their order with the tokens and characters before them, and the system turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    opening = F.concat(F.lit("<|"), F.url_encode(role), F.lit("|>\n"))
    turns = conversations.select(
        "conv_id", "turn", role.alias("role"), opening.alias("opening"), escape(text).alias("text"), *([F.col(tokens).alias("given")] if tokens else [])
    ).withColumn("marked", F.concat("opening", "text", F.lit(END)))
    count = F.greatest(F.coalesce("given", F.lit(0)), F.lit(1)) if tokens else F.ceil(F.length("marked") / TOKEN_CHARS)
    turns = turns.withColumns({"tokens": count.cast("long"), "chars": F.length("marked").cast("long")})
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    earlier, so_far = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.withColumns({
        "place": F.row_number().over(order),
        "before": F.coalesce(F.sum("tokens").over(earlier), F.lit(0)),
        "at": F.coalesce(F.sum("chars").over(earlier), F.lit(0)),
    })
    system = F.when(F.col("role") == "system", F.struct("place", "tokens", "chars", "marked"))
    return placed.withColumns({"system": F.first(system, ignorenulls=True).over(so_far), "part": F.floor(F.col("before") / (PART * budget))})


def _window_starts(turns: Column, system: Column, budget: int, history: int) -> Column:
    """Per window, the index of its ``first`` own turn and of the first turn repeated ``since``."""
    state = F.struct(F.lit(0).cast("long").alias("used"), F.array().cast("array<struct<first:int,since:int>>").alias("starts"))

    def begin(done: Column, turn: Column) -> Column:
        always = F.when(system["place"] < turn["place"], system["tokens"]).otherwise(0)
        room = F.greatest(F.least(F.lit(history), budget - always - turn["tokens"]), F.lit(0))
        since = F.size(F.filter(turns, lambda t: t["before"] < turn["before"] - room))
        start = F.struct((turn["place"] - turns[0]["place"]).alias("first"), since.alias("since"))
        used = always + turn["before"] - F.get(turns, start["since"])["before"] + turn["tokens"]
        return F.struct(used.alias("used"), F.concat(done["starts"], F.array(start)).alias("starts"))

    def add(done: Column, turn: Column) -> Column:
        fits = (F.size(done["starts"]) > 0) & (done["used"] + turn["tokens"] <= budget)
        return F.when(fits, F.struct((done["used"] + turn["tokens"]).alias("used"), done["starts"].alias("starts"))).otherwise(begin(done, turn))

    return F.aggregate(turns, state, add, lambda done: done["starts"])


def format_conversations(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens: str | None = None) -> DataFrame:
    """Training windows of all conversations.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``, and may have a
    column ``tokens`` with each turn's count; otherwise its length gives an estimate.
    Turns are ordered by ``turn``, NULL first, then role and text.  A NULL role or text
    counts as empty.  Repeated rows are turns of their own.

    Returns ``conv_id``, ``part`` and ``window`` (their order within a conversation),
    ``text``, ``n_repeated`` (turns at its start that earlier windows hold),
    ``n_tokens``, and ``loss``, the spans of ``text`` that are targets, in code
    points, ends exclusive.  No turn is cut: one that exceeds the budget by itself has a
    window without history, and ``n_tokens`` shows it.
    """
    placed = _marked_turns(conversations, budget, tokens)
    kept = F.struct("place", "before", "at", "tokens", "chars", "role", F.length("opening").alias("lead"), "marked")
    parts = placed.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(kept)).alias("turns"), F.max("system").alias("system"))
    turns, system = F.col("turns"), F.col("system")

    def window(starts: Column, start: Column, number: Column) -> Column:
        last = F.coalesce(F.get(starts, number + 1)["first"], F.size(turns))
        own = F.slice(turns, start["first"] + 1, last - start["first"])
        has_system = F.coalesce(system["place"] < own[0]["place"], F.lit(False))
        past = F.filter(F.slice(turns, start["since"] + 1, start["first"] - start["since"]), lambda t: ~has_system | (t["place"] != system["place"]))
        shown = F.concat(F.when(has_system, F.array(system["marked"])).otherwise(F.array().cast("array<string>")), F.transform(past, lambda t: t["marked"]))
        total = lambda field: F.aggregate(past, F.when(has_system, system[field]).otherwise(0).cast("long"), lambda n, t: n + t[field])

        def target(turn: Column, shift: Column) -> Column:
            begin = shift + turn["at"] + turn["lead"]
            return F.struct(begin.alias("start"), (begin + turn["chars"] - turn["lead"] - len(END)).alias("end"))

        answers = F.filter(own, lambda t: t["role"] == "assistant")
        end = F.element_at(own, -1)
        return F.struct(
            number.alias("window"),
            F.concat(F.array_join(shown, ""), F.array_join(F.transform(own, lambda t: t["marked"]), "")).alias("text"),
            F.size(shown).alias("n_repeated"),
            (total("tokens") + end["before"] + end["tokens"] - own[0]["before"]).alias("n_tokens"),
            let(total("chars") - own[0]["at"], lambda shift: F.transform(answers, lambda t: target(t, shift))).alias("loss"),
        )

    windows = let(_window_starts(turns, system, budget, history), lambda starts: F.transform(starts, lambda s, i: window(starts, s, i)))
    return parts.select("conv_id", "part", F.inline(windows))


def read_windows(windows: DataFrame) -> DataFrame:
    """What the windows say: ``turns``, their own turns with ``role`` and ``text``, and ``learned``, the targets' texts."""

    def turn(piece: Column) -> Column:
        head = F.regexp_extract(piece, r"^<\|([^|]*)\|>\n", 1)
        return F.struct(F.url_decode(head).alias("role"), unescape(F.substring(piece, F.length(head) + 6, F.length(piece))).alias("text"))

    pieces = F.split("text", r"<\|end\|>\n", -1)
    own = let(pieces, lambda p: F.slice(p, F.col("n_repeated") + 1, F.size(p) - 1 - F.col("n_repeated")))
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return windows.withColumns({"turns": F.transform(own, turn), "learned": learned})
