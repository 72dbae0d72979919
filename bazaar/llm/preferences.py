"""Formatting of preference pairs for training: one prompt, a chosen and a rejected completion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def render(turn: Column) -> Column:
    """A turn as text, with markers for its role and its end; a null role or text is empty."""
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"), F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def preference_examples(turns: DataFrame) -> DataFrame:
    """Turn pairs of conversations into training examples.

    Takes one row per turn: pair_id, side ("chosen" or "rejected"), turn, role
    and text. Returns per pair: pair_id, prompt_turns, prompt (the longest run
    of opening turns that both sides share, rendered once), and for each side
    its completion (the turns after it) as ``chosen`` and ``rejected``, with
    ``chosen_mask`` and ``rejected_mask``: the spans (start, length, in
    characters) that are trained on. Those are the assistant's turns with their
    end marker; what users say after the sides part is context only.

    Turns go by number, a null number first; turns that share a number go by
    role and text, so repeated rows stay next to each other on either side. A
    side without turns has an empty completion; equal sides have both
    completions empty. Turns without a pair or of another side are left out. A
    pair's turns are gathered in one row, as its example is one.
    """
    told = turns.where(F.col("pair_id").isNotNull() & F.col("side").isin("chosen", "rejected"))
    turn = F.struct("turn", "role", "text")
    side = lambda name: F.sort_array(F.collect_list(F.when(F.col("side") == name, turn))).alias(name)
    pairs = told.groupBy("pair_id").agg(side("chosen"), side("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]) & a.isNotNull() & b.isNotNull())
    parted = F.array_position(same, False)
    pairs = pairs.withColumn("prompt_turns", F.when(parted > 0, parted - 1).otherwise(F.size(same)).cast("int"))
    after = lambda name: F.slice(name, F.col("prompt_turns") + 1, F.size(name) + 1)
    text = lambda turns: F.array_join(F.transform(turns, render), "")
    pairs = pairs.select("pair_id", "prompt_turns", text(F.slice("chosen", 1, F.col("prompt_turns"))).alias("prompt"), after("chosen").alias("chosen"), after("rejected").alias("rejected"))
    return pairs.select(
        "pair_id", "prompt_turns", "prompt",
        text(F.col("chosen")).alias("chosen"), _trained(F.col("chosen")).alias("chosen_mask"),
        text(F.col("rejected")).alias("rejected"), _trained(F.col("rejected")).alias("rejected_mask"),
    )


def _trained(turns: Column) -> Column:
    """Where the assistant's words stand in the rendered turns."""
    none = F.array().cast("array<struct<start:int,length:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def add(seen: Column, turn: Column) -> Column:
        whole = F.length(render(turn))
        opening = F.length(F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n")))
        span = F.array(F.struct((seen["at"] + opening).alias("start"), (whole - opening).alias("length")))
        spans = F.when(turn["role"] == "assistant", F.concat(seen["spans"], span)).otherwise(seen["spans"])
        return F.struct((seen["at"] + whole).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda seen: seen["spans"])
