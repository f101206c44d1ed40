"""Small hand-worked cases with known answers, on rows the tests build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchside.functions import probability as P
from pitchside.operators import cells as C
from pitchside.operators import deliveries as D
from pitchside.operators import forecast as FC
from pitchside.schemas import COUNTERS

CASES = {
    "ordinary": [4, 4, 2, 0, 4, 0, 2, 0, 4, 36, 20],
    "empty": [0] * 11,
    "only_dismissals": [0, 0, 0, 0, 0, 0, 0, 0, 2, 0, 2],
    "threshold": [0, 1, 0, 0, 0, 0, 0, 0, 1, 1, 2],
    "missing_mass": [1, 1, 0, 0, 0, 0, 0, 0, 0, 1, 4],
}
EXPECTED = {
    "ordinary": ([.25, .5, .625, .625, .875, .875, 1, 1], 0.8, 4),
    "empty": ([.125, .25, .375, .5, .625, .75, .875, 1], 0.95, 14),
    "only_dismissals": ([.125, .25, .375, .5, .625, .75, .875, 1], 0.0, 1),
    "threshold": ([0, 1, 1, 1, 1, 1, 1, 1], 0.5, 2),
    "missing_mass": ([.25, .5, .5, .5, .5, .5, .5, .5], 1.0, None),
}


@pytest.fixture(scope="module")
def cells(spark):
    rows = [(i, 0, *counts) for i, counts in enumerate(CASES.values())]
    return spark.createDataFrame(
        rows, "bat_cluster int, bowl_cluster int, " + ", ".join(f"{c} bigint" for c in COUNTERS))


def test_cell_cdf_survival_and_out_ball(cells):
    arrays = {r.bat_cluster: r for r in C.with_cell_arrays(cells).collect()}
    summary = {r.bat_cluster: r for r in C.cell_summary(cells).collect()}
    for i, name in enumerate(CASES):
        cdf, survival, out = EXPECTED[name]
        assert arrays[i].cdf == pytest.approx(cdf), name
        assert summary[i].survival == pytest.approx(survival), name
        assert summary[i].out_ball == out, name


def test_draws_follow_the_bounds(spark):
    ordinary = [.25, .5, .625, .625, .875, .875, 1.0, 1.0]
    missing = [.25, .5, .5, .5, .5, .5, .5, .5]
    rows = [(u, ordinary) for u in (0.0, 0.25, 0.5, 0.625, 0.7, 0.9)] + [(0.75, missing)]
    df = spark.createDataFrame(rows, "u double, cdf array<double>")
    got = [r.o for r in df.select(P.pick_outcome(F.col("u"), F.col("cdf")).alias("o")).collect()]
    assert got == [0, 0, 1, 2, 4, 6, 0]


def test_uniform_draw_hash_of_a_known_key(spark):
    df = spark.createDataFrame([(1, 1, 1)], "m long, i int, s int")
    u = df.select(P.uniform_draw(42, F.col("m"), F.col("i"), F.col("s")).alias("u")).first().u
    assert u * 2 ** 32 == pytest.approx(1280479150)


INNINGS_1 = ["1", "4", "W", "2", "0", "3", "6", "W"]
INNINGS_2 = ["6", "6", "W", "4", "1", "6"]
SLOTS_1 = [1, 2, 2, 3, 3, 3, 3, 3]
SLOTS_2 = [1, 1, 1, 3, 3, 2]


@pytest.fixture(scope="module")
def short_match(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for innings, balls, slots in ((1, INNINGS_1, SLOTS_1), (2, INNINGS_2, SLOTS_2)):
        for seq, (ball, slot) in enumerate(zip(balls, slots), start=1):
            wicket = 1 if ball == "W" else 0
            runs = 0 if wicket else int(ball)
            rows.append((7, innings, seq, f"S{innings}-{slot}", "B", runs, wicket,
                         t0 + dt.timedelta(minutes=seq)))
    return spark.createDataFrame(
        rows, "match_id long, innings int, seq int, batter string, bowler string, runs int, "
              "wicket int, recorded_at timestamp")


def test_strike_rotation(short_match):
    out = D.strike_rotation(short_match).orderBy("innings", "seq").collect()
    assert [r.slot for r in out if r.innings == 1] == SLOTS_1
    assert [r.slot for r in out if r.innings == 2] == SLOTS_2


def test_over_scores_and_fall_of_wickets(short_match):
    overs = D.over_scores(short_match.where("innings = 1")).collect()
    assert [(r.over_no, r.runs, r.wickets) for r in overs] == [(1, 10, 1)]
    fow = D.fall_of_wickets(short_match.where("innings = 1")).orderBy("wicket_no").collect()
    assert [(r.batter, r.score, r.wicket_no) for r in fow] == [("S1-2", 5, 1), ("S1-3", 16, 2)]


def test_batter_scores(short_match):
    scores = {r.batter: (r.runs, r.balls_survived, r.out)
              for r in D.batter_scores(short_match.where("innings = 1")).collect()}
    assert scores == {"S1-1": (1, 1, 0), "S1-2": (4, 1, 1), "S1-3": (11, 4, 1)}


def test_chase_totals_top_scorers_and_result(short_match):
    kept = D.chase_cutoff(short_match)
    assert kept.where("innings = 2").count() == 5
    totals = {r.innings: (r.runs, r.wickets) for r in D.innings_totals(kept).collect()}
    assert totals == {1: (16, 2), 2: (17, 1)}
    tops = {r.innings: (r.batter, r.runs) for r in D.top_scorer(kept).collect()}
    assert tops == {1: ("S1-3", 11), 2: ("S2-1", 12)}
    result = D.match_result(kept).first()
    assert (result.winner_innings, result.margin, result.margin_type) == (2, 9, "wickets")


def test_match_result_margins(spark):
    rows = [(1, 1, 1, 150, 0), (1, 2, 1, 149, 3), (2, 1, 1, 150, 0), (2, 2, 1, 150, 0),
            (3, 1, 1, 80, 0)]
    balls = spark.createDataFrame(rows, "match_id long, innings int, seq int, runs int, wicket int")
    res = {r.match_id: (r.winner_innings, r.margin, r.margin_type)
           for r in D.match_result(balls).collect()}
    assert res == {1: (1, 1, "runs"), 2: (None, None, "tie"), 3: (None, None, None)}
    assert D.match_result(balls, margin_offset=-1).where("match_id = 1").first().margin == 0


@pytest.mark.parametrize("case,runs", [("ordinary", 67.5), ("empty", 392.0),
                                       ("only_dismissals", 0.0), ("missing_mass", 30.0)])
def test_forecast_when_every_cell_is_alike(spark, cells, case, runs):
    index = list(CASES).index(case)
    summary = C.cell_summary(cells).where(F.col("bat_cluster") == index).first()
    slots = spark.range(1, 11).select(
        F.lit(1).cast("long").alias("match_id"), F.lit(1).alias("innings"), F.col("id").cast("int").alias("slot"),
        F.lit(summary.survival).alias("s"), F.lit(summary.expected_runs).alias("m"))
    sides = spark.createDataFrame([(1, 1, "AAA")], "match_id long, innings int, batting_team string")
    out = FC.side_forecast(slots, sides).first()
    assert out.expected_runs == pytest.approx(runs)
    assert out.slots_used == 10


def test_top_scorer_can_require_a_dismissal(short_match):
    kept = D.chase_cutoff(short_match)
    tops = {r.innings: (r.batter, r.runs) for r in D.top_scorer(kept, dismissed_only=True).collect()}
    # Innings 2: the only dismissed batter (slot 1) still tops; innings 1: slot 3 was out.
    assert tops == {1: ("S1-3", 11), 2: ("S2-1", 12)}
    partial = short_match.where("innings = 1 AND seq <= 2")
    assert D.top_scorer(partial, dismissed_only=True).count() == 0


def test_longer_innings_limit(spark):
    rows = [(1, 1, seq, "A", "B", 1, 0) for seq in range(1, 131)]
    balls = spark.createDataFrame(rows, "match_id long, innings int, seq int, batter string, "
                                        "bowler string, runs int, wicket int")
    assert D.innings_cutoff(balls).count() == 120
    assert D.innings_cutoff(balls, max_balls=126).count() == 126
