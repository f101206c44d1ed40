"""Jobs that tell which player a name stands for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import names as N
from pitchside.sources import lineups as S
from pitchside.sources.tables import read_table


def _names_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct name in the bowling careers, the history, the feed and the valid team sheets."""
    history = read_table(spark, data_dir, "pair_history")
    sheets = S.parse_sheets(read_table(spark, data_dir, "lineup_sheets")).where("valid")
    columns = [
        read_table(spark, data_dir, "bowling_careers").select("player"),
        history.select("batter"),
        history.select(F.explode("opponents.bowler")),
        read_table(spark, data_dir, "deliveries").select(F.explode(F.array("batter", "non_striker", "bowler"))),
        sheets.select(F.explode(F.concat("batting", "bowling")))]
    # Each source is made distinct by itself first, so only names are shuffled, not balls.
    names = [df.toDF("name").distinct() for df in columns]
    return names[0].union(names[1]).union(names[2]).union(names[3]).union(names[4]).distinct()


def player_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link every spelling of a name in use to one player of the batting careers.

    ``found`` tells how: ``exact``, ``initial`` (a short form of one player),
    ``ambiguous`` (of several, so ``player`` is null) or ``none``.
    """
    roster = N.roster_of(read_table(spark, data_dir, "batting_careers").select(F.col("player").alias("name")))
    return N.link_names(_names_in_use(spark, data_dir), roster)
