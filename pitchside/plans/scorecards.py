"""Jobs over the ball feed: scorecards, cutoffs, results and per-ball draws.

Every job reads the raw feed and first keeps the latest version of each ball.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import ball_outcomes as B
from pitchside.operators import deliveries as D
from pitchside.operators import fixtures as X
from pitchside.operators import labels as L
from pitchside.operators import matchups as M
from pitchside.session import run_folder
from pitchside.sinks import write_table
from pitchside.sources import lineups as S
from pitchside.sources.tables import read_table

BALL_COLUMNS = ["batter", "bowler", "runs", "wicket"]
K = 8
# Balls per innings before the cutoff; 126 gives the 21-over limit some sources use.
MAX_BALLS = 120


def _balls(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Latest version of each ball, carrying only ``columns``."""
    return D.latest_balls(read_table(spark, data_dir, "deliveries"),
                          BALL_COLUMNS if columns is None else columns)


def _match_balls(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Latest balls co-located by match for the window jobs."""
    return _balls(spark, data_dir, columns)


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.current_labels(read_table(spark, data_dir, "assignment_log"), K)


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pooled_cells(spark, read_table(spark, data_dir, "pair_history"),
                          _labels(spark, data_dir), K)


def _fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.current_fixtures(read_table(spark, data_dir, "fixtures"))


def _sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.current_sheets(S.parse_sheets(read_table(spark, data_dir, "lineup_sheets")))


def innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, wickets and balls of every innings in the feed (no cutoffs)."""
    return D.innings_totals(_balls(spark, data_dir, ["runs", "wicket"]))


def batter_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, balls, balls survived and dismissal per batter and innings."""
    return D.batter_scores(_balls(spark, data_dir, ["batter", "runs", "wicket"]))


def number_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over and ball number of every ball."""
    return (D.number_deliveries(_match_balls(spark, data_dir, []))
            .select("match_id", "innings", "seq", "over_no", "ball_no"))


def over_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score at the end of each completed over."""
    return D.over_scores(_match_balls(spark, data_dir, ["runs", "wicket"]))


def fall_of_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, wicket number and batter at each wicket."""
    return D.fall_of_wickets(_match_balls(spark, data_dir, ["batter", "runs", "wicket"]))


def innings_cutoff(spark: SparkSession, data_dir: str, max_balls: int = MAX_BALLS) -> DataFrame:
    """Balls up to the tenth wicket or the ``max_balls``-th ball of each innings."""
    return (D.innings_cutoff(_match_balls(spark, data_dir), max_balls)
            .select("match_id", "innings", "seq", *BALL_COLUMNS))


def chase_cutoff(spark: SparkSession, data_dir: str, max_balls: int = MAX_BALLS) -> DataFrame:
    """Innings cutoff, and innings 2 ending on the ball that passes the target."""
    return (D.chase_cutoff(_match_balls(spark, data_dir), max_balls)
            .select("match_id", "innings", "seq", *BALL_COLUMNS))


def top_scorer(spark: SparkSession, data_dir: str, max_balls: int = MAX_BALLS,
               dismissed_only: bool = False) -> DataFrame:
    """Highest scorer of every innings after the cutoffs."""
    kept = D.chase_cutoff(_match_balls(spark, data_dir, ["batter", "runs", "wicket"]), max_balls)
    return D.top_scorer(kept, dismissed_only)


def match_result(spark: SparkSession, data_dir: str, max_balls: int = MAX_BALLS,
                 margin_offset: int = 0) -> DataFrame:
    """Winner innings and margin of every match after the cutoffs."""
    kept = D.chase_cutoff(_match_balls(spark, data_dir, ["runs", "wicket"]), max_balls)
    return D.match_result(kept, margin_offset)


def batting_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting and fielding team of each innings from the toss."""
    return X.batting_sides(_fixtures(spark, data_dir))


def scan_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid team sheet as batting slots and the bowler of each over."""
    return S.sheet_rows(S.parse_sheets(read_table(spark, data_dir, "lineup_sheets")))


def invalid_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team sheets that break the layout, with the reason."""
    return S.invalid_sheets(S.parse_sheets(read_table(spark, data_dir, "lineup_sheets")))


def bowler_for_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sheet's bowler and the feed's bowlers for every over in the feed."""
    sides = X.batting_sides(_fixtures(spark, data_dir))
    return X.bowler_for_over(_balls(spark, data_dir, ["bowler"]), sides, _sheets(spark, data_dir))


def strike_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting slot on strike for every ball, and the sheet's name for it."""
    rotated = D.strike_rotation(_match_balls(spark, data_dir, ["runs", "wicket"]))
    sides = X.batting_sides(_fixtures(spark, data_dir))
    named = X.sheet_batter(rotated, sides, _sheets(spark, data_dir))
    return named.select("match_id", "innings", "seq", "side", "slot", "sheet_batter")


def scorecards(spark: SparkSession, data_dir: str, columns: Sequence[str] = ("batter", "runs", "wicket")) -> DataFrame:
    """One result row per played match with teams, totals, top scorers and winner.

    ``columns`` of the feed are carried along. A job that also uses the balls
    itself passes the columns it takes: Spark then shuffles the feed once for both.
    """
    summary = D.match_summary(D.chase_cutoff(_match_balls(spark, data_dir, columns)))
    fixtures = _fixtures(spark, data_dir).select(
        "match_id", F.col("first").alias("batting_first"), F.col("second").alias("batting_second"))
    joined = summary.join(fixtures, "match_id", "left")
    winner = (F.when(F.col("winner_innings") == 1, F.col("batting_first"))
              .when(F.col("winner_innings") == 2, F.col("batting_second")))
    return joined.select(
        "match_id", "batting_first", "batting_second", "runs1", "wickets1", "runs2", "wickets2",
        "top1_batter", "top2_batter", "winner_innings", winner.alias("winner"), "margin",
        "margin_type")


def match_scorecards(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write the scorecards table (replacing earlier output) and read it back."""
    table = table or "match_scorecards"
    return write_table(spark, scorecards(spark, data_dir), table, run_folder(spark, f"tables/{table}", data_dir))


def sample_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable drawn outcome for every labelled ball of the feed (seed 42)."""
    return B.sample_outcomes(_balls(spark, data_dir, ["batter", "bowler"]),
                             _labels(spark, data_dir), _cells(spark, data_dir),
                             read_table(spark, data_dir, "deliveries"), seed=42)


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running survival product per batter over all their labelled balls."""
    return B.survival_curve(_balls(spark, data_dir, ["batter", "bowler"]),
                            _labels(spark, data_dir), _cells(spark, data_dir),
                            read_table(spark, data_dir, "deliveries"))


def delivery_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven counters per batter-bowler pair from the feed."""
    return M.pair_counts(_balls(spark, data_dir))


def delivery_matchup_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 64 cells built from the feed's pair counters instead of older history."""
    pairs = M.pair_counts(_balls(spark, data_dir))
    labelled = M.attach_clusters(pairs, _labels(spark, data_dir))
    return M.dense_matchup_grid(spark, M.sum_counters(labelled, M.CELL_KEY), K)


def delivery_batting_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting features per batter from the feed, in integer hundredths."""
    balls = _balls(spark, data_dir, ["batter", "runs", "wicket"])
    agg = balls.groupBy(F.col("batter").alias("player")).agg(
        F.sum("runs").alias("runs"), F.sum("wicket").alias("outs"), F.count(F.lit(1)).alias("n"))
    return agg.select(
        "player",
        F.coalesce(F.floor(F.try_divide(100 * F.col("runs"), F.col("outs"))), F.lit(0)).cast("bigint").alias("f1"),
        F.floor(10000 * F.col("runs") / F.col("n")).cast("bigint").alias("f2"),
        (100 * F.col("n")).cast("bigint").alias("f3"))


def delivery_bowling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bowling features per bowler from the feed, in integer hundredths."""
    balls = _balls(spark, data_dir, ["bowler", "runs", "wicket"]).where(F.col("bowler").isNotNull())
    agg = balls.groupBy(F.col("bowler").alias("player")).agg(
        F.sum("runs").alias("runs"), F.sum("wicket").alias("wkts"), F.count(F.lit(1)).alias("n"))
    return agg.select(
        "player",
        F.coalesce(10 * F.floor(F.try_divide(10 * F.col("n"), F.col("wkts"))), F.lit(0)).cast("bigint").alias("f1"),
        F.floor(600 * F.col("runs") / F.col("n")).cast("bigint").alias("f2"),
        (100 * F.col("n")).cast("bigint").alias("f3"))


def batter_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven counters of every batter against each bowler cluster, from the feed.

    A fallback level between a pair's own history and the cluster cell: a
    batter who never met a bowler is still judged by how they fared against
    that bowler's kind. Balls whose bowler has no current label (0-7) are left out.
    """
    pairs = M.pair_counts(_balls(spark, data_dir))
    bowl = L.role_labels(_labels(spark, data_dir), "bowling", "bowler", "bowl_cluster")
    return M.sum_counters(pairs.join(bowl, "bowler"), ["batter", "bowl_cluster"])


def bowler_over_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balls, runs, wickets and economy per bowler and over number, from the feed.

    Over numbers count balls in sixes by position in the innings, as in
    ``number_deliveries``; economy is runs per six balls. It shows how a
    bowler fares by phase of the innings. Balls with no bowler are left out.
    """
    numbered = D.number_deliveries(_match_balls(spark, data_dir, ["bowler", "runs", "wicket"]))
    per_over = (numbered.where(F.col("bowler").isNotNull())
                .groupBy("bowler", "over_no")
                .agg(F.count(F.lit(1)).alias("balls"), F.sum("runs").cast("bigint").alias("runs"),
                     F.sum("wicket").cast("bigint").alias("wickets")))
    return per_over.withColumn("economy", 6 * F.col("runs") / F.col("balls"))


def team_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's matches, wins, losses, ties and runs per season.

    Every played match with a valid fixture adds one entry per side, to the
    team batting in that innings, also if the second innings was not played.
    """
    results = D.match_result(D.chase_cutoff(_match_balls(spark, data_dir, ["runs", "wicket"])))
    played = results.join(_fixtures(spark, data_dir), "match_id")

    def entry(innings: int, team: str) -> Column:
        other = 3 - innings
        return F.struct(F.col(team).alias("team"), F.lit(innings).alias("side"),
                        F.col(f"runs{innings}").alias("runs_for"), F.col(f"runs{other}").alias("runs_against"))

    entries = played.select("season", "winner_innings", "margin_type",
                            F.inline(F.array(entry(1, "first"), entry(2, "second"))))
    won = F.col("winner_innings") == F.col("side")
    records = entries.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("played"), F.count_if(won).alias("won"), F.count_if(~won).alias("lost"),
        F.count_if(F.col("margin_type") == "tie").alias("tied"), F.count_if(F.col("margin_type").isNull()).alias("no_result"),
        F.sum("runs_for").alias("runs_for"), F.sum("runs_against").alias("runs_against"))
    teams = read_table(spark, data_dir, "teams").select(F.col("team_code").alias("team"), "team_name")
    return records.join(teams, "team", "left").select(
        "season", "team", "team_name", "played", "won", "lost", "tied", "no_result", "runs_for", "runs_against")
