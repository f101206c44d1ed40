"""Forecast jobs: sheet pairings, cold-start pairs, expected runs and winners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import forecast as FC
from pitchside.operators import labels as L
from pitchside.operators import matchups as M
from pitchside.operators.deliveries import latest_balls
from pitchside.operators.fixtures import current_fixtures, latest_fixtures
from pitchside.plans import scorecards
from pitchside.plans.matrix import published_cells
from pitchside.session import run_folder
from pitchside.sinks import write_table
from pitchside.sources import lineups as S
from pitchside.sources.tables import read_table

K = 8
MAX_BALLS = 120


def _sides(spark: SparkSession, data_dir: str, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current fixtures, and both batting sides of each with every player's cluster."""
    current = current_fixtures(read_table(spark, data_dir, "fixtures"))
    sheets = S.current_sheets(S.parse_sheets(read_table(spark, data_dir, "lineup_sheets")))
    return current, FC.labelled_sides(FC.fixture_sides(current, sheets), labels)


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.current_labels(read_table(spark, data_dir, "assignment_log"), K)


def _cells(spark: SparkSession, data_dir: str, labels: DataFrame) -> DataFrame:
    return M.pooled_cells(spark, read_table(spark, data_dir, "pair_history"), labels, K)


def fixture_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every slot-against-over pairing of each fixture with its fallback cell."""
    labels = _labels(spark, data_dir)
    sides = _sides(spark, data_dir, labels)[1]
    return FC.with_cells(FC.sheet_pairings(sides), _cells(spark, data_dir, labels)).select(
        "match_id", "innings", "slot", "over_no", "batter", "bowler", "bat_cluster",
        "bowl_cluster", "survival", "expected_runs")


def cold_start_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs the sheets bring together that never met in head-to-head history."""
    sides = _sides(spark, data_dir, _labels(spark, data_dir))[1]
    set_up = (FC.sheet_pairings(sides).groupBy("batter", "bowler", "bat_cluster", "bowl_cluster")
              .agg(F.count_distinct("match_id").alias("fixtures")))
    met = M.flatten_pair_counts(read_table(spark, data_dir, "pair_history")).select("batter", "bowler").distinct()
    return (set_up.join(met, ["batter", "bowler"], "left_anti")
            .select("batter", "bowler", "bat_cluster", "bowl_cluster", "fixtures"))


def _forecast_sides(spark: SparkSession, data_dir: str, max_balls: int = MAX_BALLS,
                    cells: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Current fixtures and the expected runs of each batting side, from the given or the pooled cells."""
    labels = _labels(spark, data_dir)
    current, sides = _sides(spark, data_dir, labels)
    if cells is None:
        cells = _cells(spark, data_dir, labels)
    return current, FC.side_forecast(FC.slot_averages(sides, cells), sides, max_balls)


def lineup_forecast(spark: SparkSession, data_dir: str, max_balls: int = MAX_BALLS,
                    cells: DataFrame | None = None) -> DataFrame:
    """Expected runs of each batting side of every fixture."""
    return _forecast_sides(spark, data_dir, max_balls, cells)[1]


def fixture_forecasts(spark: SparkSession, data_dir: str, cells: DataFrame | None = None) -> DataFrame:
    """Likely winner of every fixture whose two sheets are valid, with its season (lazy)."""
    return FC.fixture_forecast(*_forecast_sides(spark, data_dir, cells=cells))


def forecast_fixtures(spark: SparkSession, data_dir: str, table: str = "fixture_forecasts") -> DataFrame:
    """Forecast every fixture and write the forecasts table, replacing earlier ones.

    The matrix is the one ``build_matchup_matrix`` saved for this folder; before
    its first run the cells are pooled from the history.
    """
    forecasts = fixture_forecasts(spark, data_dir, published_cells(spark, data_dir)).drop("season")
    return write_table(spark, forecasts, table, run_folder(spark, f"tables/{table}", data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of played fixtures whose forecast winner was the actual winner."""
    return FC.forecast_accuracy(fixture_forecasts(spark, data_dir),
                                scorecards.scorecards(spark, data_dir))


def forecast_accuracy_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast accuracy per season of the fixture (latest listing of each match).

    Same counting as ``forecast_accuracy``: a match counts when both a
    forecast winner and an actual winner exist.
    """
    return FC.forecast_accuracy(fixture_forecasts(spark, data_dir), scorecards.scorecards(spark, data_dir), ["season"])


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast against actual margins per season, seen from the side batting first.

    Shows whether forecasts lean to one side (the two mean margins) or
    overstate differences (a slope below 1). Matches with a forecast and a
    played second innings count, ties too.
    """
    current, runs = _forecast_sides(spark, data_dir)
    sign = F.when(F.col("innings") == 1, 1).otherwise(-1)
    forecast = runs.groupBy("match_id").agg(F.sum(sign * F.col("expected_runs")).alias("forecast"))
    actual = (scorecards.match_result(spark, data_dir).where(F.col("margin_type").isNotNull())
              .select("match_id", (F.col("runs1") - F.col("runs2")).alias("actual")))
    return FC.forecast_calibration(current.select("match_id", "season").join(forecast, "match_id").join(actual, "match_id"))


def next_season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each season's fixtures from the balls of earlier seasons only, and score the forecasts.

    This is the honest test of the matrix: no ball of a season, or of a later
    one, can change that season's forecasts. Encounters are pooled once per
    season and added up over the seasons. ``training_balls`` is the number of
    balls behind the season's cells.
    """
    labels = _labels(spark, data_dir)
    seasons = latest_fixtures(read_table(spark, data_dir, "fixtures")).select("match_id", "season")
    balls = latest_balls(read_table(spark, data_dir, "deliveries"), scorecards.BALL_COLUMNS)
    pairs = M.pair_counts(balls.join(seasons, "match_id"), by=["season"])
    cells = M.cells_before_seasons(pairs, labels, seasons, K)
    current, sides = _sides(spark, data_dir, labels)
    forecasts = FC.fixture_forecast(current, FC.side_forecast(FC.slot_averages(sides, cells, ["season"]), sides))
    results = scorecards.scorecards(spark, data_dir, scorecards.BALL_COLUMNS)
    scores = FC.forecast_accuracy(forecasts, results, ["season"])
    # From the rows that the forecasts use, so that Spark pools the encounters once for both.
    training = (FC.matrix_rows(cells, ["season"]).select("season", F.inline(F.map_values("against")))
                .groupBy("season").agg(F.sum("balls").alias("training_balls")))
    count = [F.coalesce(c, F.lit(0)).alias(c) for c in ("matches", "correct")]
    return (current.select("season").distinct().join(training, "season").join(scores, "season", "left")
            .select("season", "training_balls", *count, "accuracy"))
