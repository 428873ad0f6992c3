"""Preference pairs as text for training: one prompt and two answers.

A pair has a chosen and a rejected conversation that begin alike. Their longest
common prefix of turns is rendered once, as the prompt; what follows in each is
a completion, in segments that say whether the model is trained on them. Only
what the assistant says is; other turns and the marks of roles are masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def _segments(turn: Column) -> Column:
    """A turn as its mark and its words; the closing mark goes with the words."""
    head = F.concat(F.lit(OPEN), turn["role"], F.lit("\n"))
    body = F.concat(turn["text"], F.lit(CLOSE))
    segment = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    return F.array(segment(head, F.lit(False)), segment(body, turn["role"] == TRAINED_ROLE), segment(F.lit("\n"), F.lit(False)))


def format_preferences(turns: DataFrame) -> DataFrame:
    """pair_id, prompt, prompt_turns, chosen and rejected of every pair in
    ``turns`` (pair_id, side, turn, role, text), side being chosen or rejected.

    Each completion is an array of (text, trained); joined to the prompt, its
    texts are the whole conversation. Null roles and texts are empty. Rows that
    repeat count once; different rows of one turn stand in the order of role and
    text. A pair whose conversations are equal has empty completions, one that
    lacks a side an empty prompt and one completion. Rows without pair_id, turn
    or a known side are left out; other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda name: F.sort_array(F.collect_set(F.when(F.col("side") == name, turn))).alias(name)
    pairs = (
        turns.where("pair_id is not null and turn is not null and side in ('chosen', 'rejected')")
        .groupBy("pair_id").agg(side("chosen"), side("rejected"))
    )
    same = F.zip_with("chosen", "rejected", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    differs = F.array_position(same, False)
    pairs = pairs.withColumn("prompt_turns", F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int"))
    rest = lambda name: F.flatten(F.transform(F.slice(name, F.col("prompt_turns") + 1, F.greatest(F.size(name), F.lit(0))), _segments)).alias(name)
    prompt = F.flatten(F.transform(F.slice("chosen", F.lit(1), F.col("prompt_turns")), _segments))
    return pairs.select("pair_id", F.array_join(prompt["text"], "").alias("prompt"), "prompt_turns", rest("chosen"), rest("rejected"))
