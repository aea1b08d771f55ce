"""Preference pairs formatted for training: one shared prompt and two masked completions.

The longest run of equal turns at the start of the chosen and the rejected
conversation is the prompt, rendered once. What follows is rendered for each
side, with the spans of text that count in the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def conversations(turns: DataFrame, key: str, turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per value of ``key`` with its ``turns`` in order, as structs of role and text.

    A repeated row counts once; different rows of one turn number follow each
    other by role and text. Null turn numbers come first.
    """
    row = F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    ordered = F.array_sort(F.collect_set(row))
    return turns.groupBy(key).agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def render(turn: Column) -> Column:
    """One turn between its marks; a null role or text is empty."""
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("")), F.lit("\n"),
                    F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END + "\n"))


def _completion(turns: Column, shared: Column, answering: str) -> Column:
    own = F.slice(turns, shared + 1, F.greatest(F.size(turns) - shared, F.lit(0)))
    return F.transform(own, lambda t: F.struct(render(t).alias("text"), t["role"].eqNullSafe(answering).alias("learn")))


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected",
                       answering: str = "assistant") -> DataFrame:
    """``pairs`` with ``shared_turns``, ``prompt``, and a completion for each side.

    ``chosen`` and ``rejected`` are arrays of turns, as ``conversations`` gives
    them. A completion is an array of rendered turns with ``learn``: true for
    the turns of ``answering``, whose text counts in the loss; the prompt never
    counts. If one side is a start of the other, or both are equal, its
    completion is empty. A null side has no turns, so nothing is shared.
    """
    left, right = (F.coalesce(F.col(c), F.expr("array()").cast("array<struct<role:string,text:string>>")) for c in (chosen, rejected))
    # The longer side's extra turns meet nulls, which no turn equals.
    differs = F.array_position(F.zip_with(left, right, lambda a, b: ~a.eqNullSafe(b)), True)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size(left)).cast("int")
    found = pairs.withColumn("shared_turns", shared)
    at = F.col("shared_turns")
    return (found.withColumn("prompt", F.array_join(F.transform(F.slice(left, 1, at), render), ""))
            .withColumn("chosen_completion", _completion(left, at, answering))
            .withColumn("rejected_completion", _completion(right, at, answering)))
