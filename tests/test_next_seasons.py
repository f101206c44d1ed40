"""Backtest, calibration, season records, name links and labels for new players, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import re
import subprocess
import sys

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitchside import sinks
from pitchside.operators import clustering as C
from pitchside.operators import forecast as FC
from pitchside.operators import names as N
from pitchside.plans import forecasting, matrix, players, scorecards, segmentation
from pitchside.schemas import TABLES
from tests.compare import assert_same_rows

T0 = dt.datetime(2020, 1, 1)
BATTERS = {team: [f"{team} Bat{i}" for i in range(11)] for team in ("AAA", "BBB")}
BOWLERS = {team: [f"{team} Bowl{i % 5}" for i in range(20)] for team in ("AAA", "BBB")}


def innings(match, number, batting, fielding, runs, balls, wicket_every=None):
    """Balls that all score ``runs``, with a wicket on every ``wicket_every``-th ball instead."""
    return [(match, number, seq, BATTERS[batting][0], BATTERS[batting][1], BOWLERS[fielding][0],
             0 if wicket_every and seq % wicket_every == 0 else runs,
             int(bool(wicket_every and seq % wicket_every == 0)), None, None, T0 + dt.timedelta(seconds=seq))
            for seq in range(1, balls + 1)]


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    """Three seasons, two teams: AAA scores more every time, except for a tie and an unfinished match."""
    folder = tmp_path_factory.mktemp("league")
    fixtures = [(1, 2021, T0, None, "aaa", "BBB ", 1), (2, 2022, T0, None, "AAA", "BBB", 2), (3, 2022, T0, None, "AAA", "BBB", 1),
                (4, 2023, T0, None, "AAA", "BBB", 1), (5, 2023, T0, None, "AAA", "BBB", 3), (6, 2023, T0, None, "AAA", "BBB", 1)]
    balls = [*innings(1, 1, "AAA", "BBB", 2, 60), *innings(1, 2, "BBB", "AAA", 1, 60, 6),
             *innings(2, 1, "BBB", "AAA", 1, 30), *innings(2, 2, "AAA", "BBB", 2, 16),
             *innings(3, 1, "AAA", "BBB", 2, 10), *innings(3, 2, "BBB", "AAA", 2, 10),
             *innings(4, 1, "AAA", "BBB", 3, 20), *innings(4, 2, "BBB", "AAA", 1, 20),
             *innings(5, 1, "AAA", "BBB", 4, 7), *innings(6, 1, "AAA", "BBB", 4, 9)]
    sheets = [(2 * match + i, match, team, T0, "\n".join(["Batting", *BATTERS[team], "Bowling", *BOWLERS[team]]))
              for match, *_ in fixtures for i, team in enumerate(("AAA", "BBB"))]
    labels = [(name, role, cluster, T0) for cluster, team in enumerate(("AAA", "BBB"))
              for role, names in (("batting", BATTERS[team]), ("bowling", sorted(set(BOWLERS[team])))) for name in names]
    rows = {"fixtures": fixtures, "deliveries": balls, "lineup_sheets": sheets, "assignment_log": labels, "pair_history": [],
            "teams": [("AAA", "The A Team", None, None, 1990)]}
    for name, content in rows.items():
        spark.createDataFrame(content, TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_backtest_learns_from_earlier_seasons_only(spark, league):
    found = {r.season: tuple(r)[1:] for r in forecasting.next_season_backtest(spark, league).collect()}
    # 2021 knows nothing, so both sides are forecast alike. Later AAA is expected to win, as it did but for the tie.
    assert found == {2021: (0, 0, 0, None), 2022: (120, 1, 1, 1.0), 2023: (186, 1, 1, 1.0)}


def test_later_balls_never_change_earlier_forecasts(spark, league, tmp_path):
    for name in TABLES.keys() & {"fixtures", "lineup_sheets", "assignment_log", "pair_history", "deliveries"}:
        table = spark.read.parquet(f"{league}/{name}.parquet")
        if name == "deliveries":
            table = table.withColumn("runs", F.when(F.col("match_id") >= 4, (F.col("runs") + 3) % 5).otherwise(F.col("runs")))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    before, after = (forecasting.next_season_backtest(spark, folder).where("season < 2023").toPandas()
                     for folder in (league, str(tmp_path)))
    assert_same_rows(before, after)


def test_backtest_shuffles_balls_and_encounters_once(spark, league):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan is final before it runs
    try:
        plan = forecasting.next_season_backtest(spark, league)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"FileScan parquet \[[^]]*\bseq#", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(season#\d+, batter#\d+, bowler#\d+", plan)) == 1


def test_backtest_passes_over_odd_and_repeated_rows(spark, league, tmp_path):
    """Rows made up for the test: balls without match, batter or bowler, a match without season; every row comes twice."""
    odd = {"deliveries": [(None, 1, 1, "AAA Bat0", None, "BBB Bowl0", 6, 0, None, None, T0), (1, 1, 61, None, None, "BBB Bowl0", 0, 0, None, None, T0),
                          (1, 1, 62, "AAA Bat0", None, None, 0, 0, None, None, T0), (7, 1, 1, "AAA Bat0", None, "BBB Bowl0", 6, 0, None, None, T0)],
           "fixtures": [(7, None, T0, None, "AAA", "BBB", 1), (None, 2022, T0, None, "AAA", "BBB", 1)],
           "assignment_log": [(None, "batting", 1, T0), ("AAA Bat0", None, 1, T0)], "lineup_sheets": [(99, 7, "AAA", T0, None)], "pair_history": []}
    for name, rows in odd.items():
        table = spark.read.parquet(f"{league}/{name}.parquet").union(spark.createDataFrame(rows, TABLES[name]))
        table.union(table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(*(forecasting.next_season_backtest(spark, folder).toPandas() for folder in (league, str(tmp_path))))


def test_calibration_is_the_line_through_the_margins(spark):
    # Season 1: actual = 10 + 2 * forecast exactly. Season 2 has equal forecasts.
    rows = [(1, 0.0, 10), (1, 5.0, 20), (1, -10.0, -10), (2, 3.0, 1), (2, 3.0, 9)]
    found = {r.season: tuple(r)[1:] for r in FC.forecast_calibration(
        spark.createDataFrame(rows, "season int, forecast double, actual long")).collect()}
    assert found[1] == pytest.approx((3, -5 / 3, 20 / 3, (10 + 15 + 0) / 3, 2.0))
    assert found[2] == (2, 3.0, 5.0, 4.0, None)


def test_calibration_counts_ties_and_needs_a_second_innings(spark, league):
    found = {r.season: r for r in forecasting.forecast_calibration(spark, league).collect()}
    # Without history all sides are forecast alike. Match 2: the side batting first lost 30 to 32.
    assert {s: (r.matches, r.forecast_margin, r.actual_margin, r.slope) for s, r in found.items()} == {
        2021: (1, 0.0, 70.0, None), 2022: (2, 0.0, -1.0, None), 2023: (1, 0.0, 40.0, None)}


def test_season_records(spark, league):
    found = {(r.season, r.team): tuple(r)[2:] for r in scorecards.team_season_records(spark, league).collect()}
    assert found == {
        (2021, "AAA"): ("The A Team", 1, 1, 0, 0, 0, 120, 50), (2021, "BBB"): (None, 1, 0, 1, 0, 0, 50, 120),
        (2022, "AAA"): ("The A Team", 2, 1, 0, 1, 0, 52, 50), (2022, "BBB"): (None, 2, 0, 1, 1, 0, 50, 52),
        (2023, "AAA"): ("The A Team", 2, 1, 0, 0, 1, 96, 20), (2023, "BBB"): (None, 2, 0, 1, 0, 1, 20, 96)}


def test_slots_average_over_the_bowlers_they_meet(spark):
    """Slot 1 meets one bowler of each cluster and one without; slot 2 has no cluster."""
    entry = "array<struct<place int, player string, cluster_number int>>"
    side = spark.createDataFrame([(1, 1, [(1, "a", 0), (2, "b", None)], [(1, "x", 0), (2, "y", 1), (3, "z", None)])],
                                 f"match_id long, innings int, batting {entry}, bowling {entry}")
    # Survival 0.9 and 0.7; every ball scores 1 run, or every ball 3.
    cells = spark.createDataFrame([(0, 0, 0, 9, 0, 0, 0, 0, 0, 0, 1, 9, 10), (0, 1, 0, 0, 0, 7, 0, 0, 0, 0, 3, 21, 10)],
                                  "bat_cluster int, bowl_cluster int, " + ", ".join(f"r{i} long" for i in range(8))
                                  + ", dismissals long, runs long, balls long")
    [row] = FC.slot_averages(side, cells).collect()
    assert (row.slot, row.s, row.m) == (1, pytest.approx(0.8), pytest.approx(2.0))


def test_names_link_to_one_player_or_say_why_not(spark):
    roster = ["Ana Maria Lopez", "ana  maria lopez ", "Bo Li", "Ben Li", "Zoé Ray", "Cher", "K Surname", "Karl Surname"]
    cases = {"ANA MARIA LOPEZ": ("Ana Maria Lopez", "exact"), "A Maria Lopez": ("Ana Maria Lopez", "initial"),
             "A Lopez": (None, "none"), "b  li": (None, "ambiguous"), "Zoé Ray": ("Zoé Ray", "exact"),
             "z ray": ("Zoé Ray", "initial"), "C": (None, "none"), "cher": ("Cher", "exact"),
             "K Surname": ("K Surname", "exact"), "Li": (None, "none"), "Bob Li": (None, "none"), "": (None, "none")}
    table = N.roster_of(spark.createDataFrame([(n,) for n in [*roster, None]], "name string"))
    names = spark.createDataFrame([(n,) for n in [*cases, *cases, None]], "name string")
    assert {r.name: (r.player, r.found) for r in N.link_names(names, table).collect()} == cases


def test_every_name_in_use_is_linked_once(spark, sf001):
    names = [r.name for r in players.player_crosswalk(spark, sf001).collect()]
    feed = spark.read.parquet(f"{sf001}/deliveries.parquet").select("batter", "bowler").toPandas()
    assert len(names) == len(set(names)) and None not in names
    assert {*feed["batter"], *feed["bowler"].dropna()} <= set(names)


def test_new_players_join_the_nearest_centre(spark):
    features = "player string, role string, f1 double, f2 double, f3 double"
    old = spark.createDataFrame([("a", "batting", 0.0, 0.0, 0.0, 5), ("b", "batting", 2.0, 0.0, 0.0, 5),
                                 ("c", "batting", 5.0, 0.0, 0.0, 2)], features + ", cluster_number int")
    new = spark.createDataFrame([("tie", "batting", 3.0, 0.0, 0.0), ("near", "batting", 1.0, 3.0, 4.0),
                                 ("alone", "bowling", 1.0, 1.0, 1.0)], features)
    found = {r.player: (r.cluster_number, r.distance) for r in C.nearest_label(new, C.label_centres(old)).collect()}
    assert found == {"tie": (2, 2.0), "near": (5, 5.0), "alone": (None, None)}


LATER_PROCESS = """
import sys
from pitchside.plans.segmentation import label_from_centres
from pitchside.session import build_session
spark = build_session("local[2]", 2, extra={"spark.checkpoint.dir": sys.argv[1], "spark.sql.warehouse.dir": sys.argv[1] + "/w"})
label_from_centres(spark, sys.argv[2]).orderBy("player", "role").toPandas().to_json(sys.argv[3])
assert spark.table("extended_assignments").groupBy("player", "role").count().filter("count > 1").count() == 0
"""


def test_another_process_labels_from_saved_centres(spark, sf001, tmp_path):
    """The later process has only the saved centres: they are moved first, and its labels follow them."""
    folder = segmentation.run_folder(spark, "segments/label_centres", sf001)
    segmentation.save_label_centres(spark, sf001)
    one = F.transform("centres", lambda c: F.struct((c.cluster_number + 10).alias("cluster_number"), c.f1, c.f2, c.f3))
    sinks.save_version(spark, sinks.saved_version(spark, folder).withColumn("centres", one), folder)
    here = segmentation.label_from_centres(spark, sf001).toPandas()
    assert len(here) and here["cluster_number"].between(10, 17).all()
    root = folder.split("/pitchside/")[0]
    subprocess.run([sys.executable, "-c", LATER_PROCESS, root, sf001, str(tmp_path / "out.json")], check=True, timeout=200)
    assert_same_rows(here, pd.read_json(tmp_path / "out.json"))


def test_results_of_one_folder_survive_runs_on_another(spark, sf001, sf0001):
    jobs = [matrix.build_matchup_matrix, forecasting.forecast_fixtures, scorecards.match_scorecards]
    first = [job(spark, sf001) for job in jobs]
    sizes = [df.count() for df in first]
    second = [job(spark, sf0001).count() for job in jobs]
    assert [df.count() for df in first] == sizes and sizes[1:] != second[1:]


def test_forecasts_read_the_saved_matrix_of_their_folder(spark, league):
    before = forecasting.forecast_fixtures(spark, league).toPandas()
    assert before["predicted_winner"].isna().all()
    cells = matrix.dense_matchup_grid(spark, league)
    sinks.save_version(spark, cells.withColumn("r6", F.when(F.col("bat_cluster") == 0, F.lit(9)).otherwise(F.lit(0)).cast("long"))
                       .withColumn("balls", F.lit(10).cast("long")).withColumn("dismissals", F.lit(1).cast("long")),
                       matrix.run_folder(spark, "snapshots/matchup_matrix", league))
    assert set(forecasting.forecast_fixtures(spark, league).toPandas()["predicted_winner"]) == {"AAA"}


def test_k_means_ends_when_rows_change_their_order(spark):
    """Many rows lie halfway between two means, and every pass sums them in another order."""
    rng = np.random.default_rng(4)
    values = np.concatenate([rng.integers(0, 40, 20_000) / 10, -rng.integers(0, 40, 20_000) / 10, np.zeros(9_000)])
    rows = spark.createDataFrame([(float(v), float(v) / 3, float(v) * 7) for v in values], "f1 double, f2 double, f3 double")
    shuffled = rows.repartition(4).sortWithinPartitions(F.rand())
    centres = C.lloyd_refine(shuffled, [(1.0, 0.3, 7.0), (-1.0, -0.3, -7.0)], 2)
    assert len(centres) == 2 and centres[0][0] > 1 > -1 > centres[1][0]
