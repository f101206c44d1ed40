"""Fixtures: which team bats in which innings, and what the team sheets assign."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.text import team_code
from pitchside.sources.lineups import OVERS


def latest_fixtures(fixtures: DataFrame) -> DataFrame:
    """Per match the row with the latest ``starts_at``, whatever its toss; team codes trimmed and upper-cased."""
    return (fixtures.groupBy("match_id")
            .agg(F.max(F.struct("starts_at", "team1", "team2", "toss", "season")).alias("f"))
            .select("match_id", "f.season", team_code(F.col("f.team1")).alias("team1"),
                    team_code(F.col("f.team2")).alias("team2"), F.col("f.toss").alias("toss")))


def current_fixtures(fixtures: DataFrame) -> DataFrame:
    """The latest row of each match, kept only with toss 1 or 2.

    ``first``/``second`` name the team batting in innings 1 and 2: the toss
    winner bats first.
    """
    valid = latest_fixtures(fixtures).where(F.col("toss").isin(1, 2))
    first = F.when(F.col("toss") == 1, F.col("team1")).otherwise(F.col("team2"))
    second = F.when(F.col("toss") == 1, F.col("team2")).otherwise(F.col("team1"))
    return valid.select("match_id", "season", "team1", "team2", "toss",
                        first.alias("first"), second.alias("second"))


def batting_sides(current: DataFrame) -> DataFrame:
    """Two rows per valid match: the batting and fielding team of each innings."""
    sides = F.array(
        F.struct(F.lit(1).alias("innings"), F.col("first").alias("batting_team"),
                 F.col("second").alias("fielding_team")),
        F.struct(F.lit(2).alias("innings"), F.col("second").alias("batting_team"),
                 F.col("first").alias("fielding_team")))
    return current.select("match_id", F.inline(sides))


def bowler_for_over(balls: DataFrame, sides: DataFrame, sheets: DataFrame) -> DataFrame:
    """Per over seen in the feed: the sheet's bowler for it and the bowlers the feed shows.

    Over n is bowled by bowling entry min(n, 20) of the fielding side's sheet.
    """
    overs = (balls.withColumn("over_no", (F.floor((F.col("seq") - 1) / 6) + 1).cast("int"))
             .groupBy("match_id", "innings", "over_no")
             .agg(F.array_sort(F.collect_set("bowler")).alias("feed_bowlers")))
    fielding = sides.select("match_id", "innings", F.col("fielding_team").alias("team"))
    sheet = sheets.select("match_id", "team", "bowling")
    joined = (overs.join(fielding, ["match_id", "innings"], "left")
              .join(sheet, ["match_id", "team"], "left"))
    pick = F.get(F.col("bowling"), F.least(F.col("over_no"), F.lit(OVERS)) - 1)
    return joined.select("match_id", "innings", "over_no", pick.alias("sheet_bowler"),
                         "feed_bowlers")


def sheet_batter(rotated: DataFrame, sides: DataFrame, sheets: DataFrame) -> DataFrame:
    """Name of the batting slot on strike from the batting side's current sheet."""
    batting = sides.select("match_id", "innings", F.col("batting_team").alias("team"))
    sheet = sheets.select("match_id", "team", "batting")
    joined = (rotated.join(batting, ["match_id", "innings"], "left")
              .join(sheet, ["match_id", "team"], "left"))
    return joined.withColumn("sheet_batter", F.get(F.col("batting"), F.col("slot") - 1))
