"""Preference records for training: one shared prompt and a chosen and a rejected completion.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_turns(turns: DataFrame, name: str) -> DataFrame:
    """One row per conversation with its turns in order, repeated rows once."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.filter("conv_id is not null").groupBy("conv_id")
            .agg(F.sort_array(F.collect_set(turn)).alias(name)))


def segments(turns: Column) -> Column:
    """Template pieces of some turns: ``text`` and whether it is ``trained`` on.

    Only what an assistant says, and the mark that ends it, is trained on.
    A text cannot forge the template's marks: its own get a space inside.
    """
    def render(turn: Column) -> Column:
        said = F.replace(turn["text"], F.lit("<|"), F.lit("< |"))
        return F.array(
            F.struct(F.concat(F.lit("<|"), turn["role"], F.lit("|>\n")).alias("text"), F.lit(False).alias("trained")),
            F.struct(F.concat(said, F.lit("<|end|>\n")).alias("text"), (turn["role"] == "assistant").alias("trained")))
    return F.flatten(F.transform(turns, render))


def preference_records(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair conversations by ``conv_id`` and split them where they part.

    Both inputs have ``conv_id, turn, role, text``. Returns ``conv_id,
    prompt_turns, prompt, chosen, rejected, usable``: the longest common prefix
    of turns rendered once, and what follows on either side as segments with a
    training mask. Turns are equal when role and text are.

    Null roles and texts count as empty; turns without a ``conv_id`` belong to
    no conversation and are left out. ``usable`` is false if a side has no
    assistant text after the prefix, as when both are equal or one is missing.
    A conversation is one training example, so it must fit into one row.
    """
    empty = "array<struct<turn:int,role:string,text:string>>"
    pairs = (ordered_turns(chosen, "good").join(ordered_turns(rejected, "bad"), "conv_id", "full")
             .select("conv_id", *[F.coalesce(c, F.array().cast(empty)).alias(c) for c in ("good", "bad")]))
    same = F.zip_with("good", "bad", lambda a, b: F.coalesce(
        (a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    parting = F.array_position(same, F.lit(False))
    pairs = pairs.withColumn("shared", F.when(parting > 0, parting - 1).otherwise(F.size("good")).cast("int"))

    def rest(side: str) -> Column:
        return segments(F.slice(side, F.col("shared") + 1, F.greatest(F.size(side) - F.col("shared"), F.lit(0))))

    records = pairs.select(
        "conv_id", F.col("shared").alias("prompt_turns"),
        F.array_join(F.transform(segments(F.slice("good", 1, F.col("shared"))), lambda s: s["text"]), "").alias("prompt"),
        rest("good").alias("chosen"), rest("bad").alias("rejected"))
    return records.withColumn("usable", F.exists("chosen", lambda s: s["trained"])
                              & F.exists("rejected", lambda s: s["trained"]))
