"""Preference pairs for training: one prompt, a chosen and a rejected completion.

Both conversations of a pair are compared turn by turn. The turns they share
from the start are rendered once, as the prompt; what follows on either side
becomes that side's completion. Completions are lists of segments, each marked
as trained on or masked: only what the assistant says is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How a turn is written: marker, role, line break, text, marker, line break.
OPEN, CLOSE = "<|turn|>", "<|end|>"
TRAINED_ROLE = "assistant"


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit(f"{CLOSE}\n"))


def _segments(turns: Column) -> Column:
    """Each turn's head, always masked, and its body, trained on for the assistant."""
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                F.struct(_head(t).alias("text"), F.lit(False).alias("trained")),
                F.struct(_body(t).alias("text"), (t["role"] == TRAINED_ROLE).alias("trained")),
            ),
        )
    )


def format_pairs(turns: DataFrame, *, pair_col: str = "pair_id") -> DataFrame:
    """``(pair_id, prompt, shared_turns, chosen, rejected)``, one row for each pair.

    ``turns`` has one row for each turn of each conversation: the pair,
    ``side`` (``chosen`` or ``rejected``), ``turn`` (its order), ``role`` and
    ``text``. ``chosen`` and ``rejected`` are arrays of ``(text, trained)``.

    A turn is shared if role and text are equal on both sides. Equal
    conversations are all prompt, with two empty completions; a pair without
    one of its sides has an empty prompt and an empty completion there. A null
    role reads as ``user`` and a null text as empty. Turns without a number
    come first, turns with the same number are ordered by role and text, and
    exactly repeated rows count once. Markers spelled out in a text are broken
    up with a space. Rows without a pair or side are left out; further columns
    are ignored.
    """
    turn = F.struct(
        turns["turn"].alias("turn"),
        F.coalesce(turns["role"], F.lit("user")).alias("role"),
        F.replace(F.coalesce(turns["text"], F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"),
    )
    sides = turns.select(turns[pair_col].alias("pair"), turns["side"].alias("side"), turn.alias("said")).where(
        "pair is not null"
    )

    def conversation(side: str) -> Column:
        said = F.array_sort(F.collect_set(F.when(F.col("side") == side, F.col("said"))))
        return F.transform(said, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))

    pairs = (
        sides.where(F.col("side").isin("chosen", "rejected"))
        .groupBy("pair")
        .agg(conversation("chosen").alias("a"), conversation("rejected").alias("b"))
    )
    same = F.zip_with("a", "b", lambda x, y: x.eqNullSafe(y))
    differs = F.array_position(same, False)
    shared = F.when(differs == 0, F.size("a")).otherwise(differs - 1).cast("int")
    cut = pairs.withColumn("shared", shared)

    def rest(side: str) -> Column:
        return _segments(F.slice(side, F.col("shared") + 1, F.size(side)))

    prompt = F.array_join(F.transform(F.slice("a", F.lit(1), F.col("shared")), lambda t: F.concat(_head(t), _body(t))), "")
    return cut.select(
        F.col("pair").alias(pair_col),
        prompt.alias("prompt"),
        F.col("shared").alias("shared_turns"),
        rest("a").alias("chosen"),
        rest("b").alias("rejected"),
    )
