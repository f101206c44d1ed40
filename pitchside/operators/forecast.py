"""Forecasts from team sheets and pooled cells.

Each batting slot meets the opposing sheet's twenty bowling entries; every
pairing falls back on the cell of the two players' clusters. Each name of a
sheet is looked up once, and the pairings are formed inside the row. The expected
score of a side uses the cell's survival to decide how many balls each slot
lasts and the cell's expected runs per ball for what those balls are worth.
Strike rotation, the order of overs and the chase are ignored, and no win
probability is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions import probability as P
from pitchside.operators.cells import cell_summary
from pitchside.operators.matchups import CELL_KEY


def fixture_sides(current: DataFrame, sheets: DataFrame) -> DataFrame:
    """Both batting sides of every valid fixture whose two teams have a sheet.

    Carries the batting side's order and the fielding side's bowling entries.
    """
    bat = sheets.select("match_id", F.col("team").alias("batting_team"), "batting")
    bowl = sheets.select("match_id", F.col("team").alias("fielding_team"), "bowling")
    sides = current.select(
        "match_id", "season",
        F.inline(F.array(
            F.struct(F.lit(1).alias("innings"), F.col("first").alias("batting_team"),
                     F.col("second").alias("fielding_team")),
            F.struct(F.lit(2).alias("innings"), F.col("second").alias("batting_team"),
                     F.col("first").alias("fielding_team")))))
    return (sides.join(bat, ["match_id", "batting_team"])
            .join(bowl, ["match_id", "fielding_team"]))


def labelled_sides(sides: DataFrame, labels: DataFrame) -> DataFrame:
    """Give every name on both sheets its current cluster.

    ``batting`` and ``bowling`` become arrays of ``place`` (from 1), ``player``
    and ``cluster_number`` (null if unlabelled). A side has 31 names, so that
    many rows meet the labels, not one per pairing.
    """
    keys = [c for c in sides.columns if c not in ("batting", "bowling")]

    def names(role: str) -> Column:
        return F.transform(role, lambda player, i: F.struct(
            F.lit(role).alias("role"), (i + 1).cast("int").alias("place"), player.alias("player")))

    def back(role: str) -> Column:
        entry = F.struct("place", "player", "cluster_number")
        return F.array_sort(F.collect_list(F.when(F.col("role") == role, entry))).alias(role)

    named = sides.select(*keys, F.inline(F.concat(names("batting"), names("bowling"))))
    return named.join(labels, ["role", "player"], "left").groupBy(*keys).agg(back("batting"), back("bowling"))


def sheet_pairings(labelled: DataFrame) -> DataFrame:
    """Every (batting slot, over) pairing of the given sides with both players' clusters.

    One row per fixture, innings, slot 1-11 and over 1-20. Sheets are
    validated to exactly 11 and 20 names, so each side yields a fixed 220
    rows: two bounded explodes, no join between players.
    """
    slots = labelled.select("match_id", "innings", "bowling", F.explode("batting").alias("bat"))
    return (slots.select("match_id", "innings", "bat", F.explode("bowling").alias("bowl"))
            .select("match_id", "innings", F.col("bat.place").alias("slot"), F.col("bowl.place").alias("over_no"),
                    F.col("bat.player").alias("batter"), F.col("bowl.player").alias("bowler"),
                    F.col("bat.cluster_number").alias("bat_cluster"), F.col("bowl.cluster_number").alias("bowl_cluster")))


def with_cells(pairings: DataFrame, cells: DataFrame) -> DataFrame:
    """Attach the survival and expected runs of each pairing's cell (null when a player is unlabelled)."""
    summary = cell_summary(cells).select(*CELL_KEY, "survival", "expected_runs")
    return pairings.join(F.broadcast(summary), CELL_KEY, "left")


def matrix_rows(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per batting cluster: its cell ``against`` each bowling cluster, with the balls behind the cell.

    ``by`` names columns that the cells depend on besides the clusters, such as the season.
    """
    cell = F.struct("survival", "expected_runs", "balls")
    return (cell_summary(cells, by=[*by, "balls"]).groupBy(*by, "bat_cluster")
            .agg(F.map_from_entries(F.collect_list(F.struct("bowl_cluster", cell))).alias("against")))


def slot_averages(labelled: DataFrame, cells: DataFrame, by: Sequence[str] = (), max_slot: int = 10) -> DataFrame:
    """Mean survival ``s`` and expected runs per ball ``m`` of each batting slot over the bowlers it meets.

    Unlabelled names drop out; a slot without any pairing has no row. Each slot
    meets one row of the matrix, its own cluster's, and the average over the
    side's bowling entries is taken inside the row. ``by`` is that of ``matrix_rows``.
    """
    met = F.filter(F.transform("bowling", lambda entry: entry["cluster_number"]), lambda cluster: cluster.isNotNull())
    slots = (labelled.select("match_id", "innings", *by, met.alias("met"), F.inline("batting"))
             .where((F.col("place") <= max_slot) & (F.size("met") > 0))
             .withColumnRenamed("cluster_number", "bat_cluster"))

    def mean(value: str) -> Column:
        total = F.aggregate("met", F.lit(0.0), lambda sofar, cluster: sofar + F.element_at("against", cluster)[value])
        return total / F.size("met")

    return (slots.join(F.broadcast(matrix_rows(cells, by)), [*by, "bat_cluster"])
            .select("match_id", "innings", F.col("place").alias("slot"), mean("survival").alias("s"),
                    mean("expected_runs").alias("m")))


def side_forecast(per_slot: DataFrame, sides: DataFrame, max_balls: int = 120) -> DataFrame:
    """Expected runs of every batting side.

    Each slot has a survival ``s`` and runs per ball ``m`` (``slot_averages``).
    It is out on ball
    n = floor(ln 0.5 / ln s) + 1 (1 if s = 0, max_balls + 1 if s = 1) and
    scores on max(0, min(n - 1, max_balls - n of earlier slots)) balls at m
    runs each. ``sides`` lists every side that gets a row, with or without
    labelled pairings.
    """
    n = P.out_ball(F.col("s"), F.lit(max_balls + 1))
    earlier = Window.partitionBy("match_id", "innings").orderBy("slot").rowsBetween(
        Window.unboundedPreceding, -1)
    used = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    scoring = F.greatest(F.lit(0), F.least(F.col("n") - 1, F.lit(max_balls) - used))
    slots = (per_slot.withColumn("n", n)
             .withColumn("scoring_balls", scoring)
             .groupBy("match_id", "innings")
             .agg(F.count(F.lit(1)).cast("int").alias("slots_used"),
                  F.sum(F.col("scoring_balls") * F.col("m")).alias("raw_runs")))
    return (sides.join(slots, ["match_id", "innings"], "left")
            .select("match_id", "innings", "batting_team",
                    F.coalesce("slots_used", F.lit(0)).alias("slots_used"),
                    F.round(F.coalesce("raw_runs", F.lit(0.0)), 6).alias("expected_runs")))


def fixture_forecast(current: DataFrame, side_runs: DataFrame) -> DataFrame:
    """One row per fixture: each team's expected runs and the likely winner (null if equal)."""
    runs = side_runs.groupBy("match_id").agg(
        F.max(F.when(F.col("innings") == 1, F.col("expected_runs"))).alias("first_runs"),
        F.max(F.when(F.col("innings") == 2, F.col("expected_runs"))).alias("second_runs"))
    joined = current.join(runs, "match_id")
    t1_first = F.col("toss") == 1
    t1 = F.when(t1_first, F.col("first_runs")).otherwise(F.col("second_runs"))
    t2 = F.when(t1_first, F.col("second_runs")).otherwise(F.col("first_runs"))
    out = joined.select("match_id", "season", "team1", "team2", t1.alias("team1_runs"), t2.alias("team2_runs"))
    winner = (F.when(F.col("team1_runs") > F.col("team2_runs"), F.col("team1"))
              .when(F.col("team2_runs") > F.col("team1_runs"), F.col("team2")))
    return out.withColumn("predicted_winner", winner)


def forecast_accuracy(forecasts: DataFrame, actual: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Share of matches with both a forecast and an actual winner that were called right, per ``by``."""
    both = (forecasts.select("match_id", *by, "predicted_winner")
            .join(actual.select("match_id", "winner"), "match_id")
            .where(F.col("predicted_winner").isNotNull() & F.col("winner").isNotNull()))
    return both.groupBy(*by).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("predicted_winner") == F.col("winner")).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct"), F.col("matches")))


def forecast_calibration(margins: DataFrame) -> DataFrame:
    """How forecast margins compare with actual ones, per season.

    ``margins`` has one row per match: ``season``, ``forecast`` and ``actual``
    margin in runs. ``slope`` is that of the least-squares line of actual on
    forecast margins: below 1 if forecasts overstate differences, null if all
    forecast margins of the season are equal. One aggregate, no sorting.
    """
    forecast, actual = F.col("forecast"), F.col("actual")
    return margins.groupBy("season").agg(
        F.count(F.lit(1)).alias("matches"), F.avg(forecast).alias("forecast_margin"), F.avg(actual).alias("actual_margin"),
        F.avg(F.abs(forecast - actual)).alias("mean_absolute_error"),
        F.when(F.min(forecast) < F.max(forecast), F.regr_slope(actual, forecast)).alias("slope"))
