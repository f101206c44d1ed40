"""Linking the spellings of a player's name across sources to one roster.

Names are compared in Unicode NFC, with single spaces and in lower case. A
short form such as ``K Surname`` stands for a roster player if exactly one has
that initial and those other names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.text import collapse_spaces, compose_names


def compared_form(name: Column) -> Column:
    return F.lower(name)


def _initial(name: Column) -> Column:
    return F.substring(name, 1, 1)


def _other_names(name: Column) -> Column:
    """Everything after the first word; null for a single word."""
    return F.when(name.contains(" "), F.regexp_replace(name, "^[^ ]* ", ""))


def roster_of(players: DataFrame) -> DataFrame:
    """One row per distinct player of column ``name``: ``form`` and the spelling ``player`` to show."""
    normal = compose_names(players.where("name is not null").select("name").distinct(), "name", "normal")
    return (normal.withColumn("normal", collapse_spaces(F.col("normal")))
            .groupBy(compared_form(F.col("normal")).alias("form")).agg(F.min("normal").alias("player")))


def link_names(names: DataFrame, roster: DataFrame) -> DataFrame:
    """Link each distinct ``name`` to a roster player: ``name, player, found``.

    ``found`` is ``exact`` for an equal name, ``initial`` for a short form of
    one player, ``ambiguous`` for a short form of several, else ``none``. The
    roster is first reduced to one row per initial and other names with the
    number of players behind it, so a common short form never forms pairs.
    """
    wanted = (compose_names(names.where("name is not null").select("name").distinct(), "name", "normal")
              .select("name", compared_form(collapse_spaces(F.col("normal"))).alias("form")))
    form = F.col("form")
    short = _other_names(form).isNotNull() & (F.char_length(F.substring_index(form, " ", 1)) == 1)
    wanted = wanted.withColumns({"initial": F.when(short, _initial(form)), "others": F.when(short, _other_names(form))})
    by_initial = (roster.where(_other_names(form).isNotNull())
                  .groupBy(_initial(form).alias("initial"), _other_names(form).alias("others"))
                  .agg(F.count("*").alias("players"), F.min("player").alias("only_player")))
    linked = wanted.join(roster, "form", "left").join(by_initial, ["initial", "others"], "left")
    found = (F.when(F.col("player").isNotNull(), "exact").when(F.col("players") == 1, "initial")
             .when(F.col("players") > 1, "ambiguous").otherwise("none"))
    return linked.select("name", F.when(found == "initial", F.col("only_player")).otherwise(F.col("player")).alias("player"),
                         found.alias("found"))
