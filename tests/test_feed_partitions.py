"""The ball feed is dealt over more tasks as it grows, and no ball is shuffled by player."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from pitchside.operators import ball_outcomes as B
from pitchside.operators import deliveries as D
from pitchside.plans import scorecards


@pytest.fixture
def feed(spark):
    balls = spark.range(2000).select(
        F.expr("id div 100").alias("match_id"), F.lit(1).alias("innings"), (F.col("id") % 100).cast("int").alias("seq"),
        F.concat(F.lit("batter "), F.col("id") % 3).alias("batter"),
        F.when(F.col("id") % 10 > 0, F.concat(F.lit("bowler "), F.col("id") % 4)).alias("bowler"),
        F.timestamp_seconds("id").alias("recorded_at"))
    return balls.unionByName(balls.limit(50))


def test_partitions_grow_with_the_feed(spark, feed, monkeypatch):
    monkeypatch.setattr(D, "BALLS_PER_TASK", 50)
    latest = D.latest_balls(feed)
    assert latest.count() == 2000
    assert latest.rdd.getNumPartitions() == 2050 // 50 + 1


@pytest.mark.parametrize("size", [50, 500_000])
def test_labels_meet_balls_by_match(spark, feed, monkeypatch, size):
    monkeypatch.setattr(D, "BALLS_PER_TASK", size)
    labels = spark.createDataFrame(
        [("batter 0", "batting", 3), ("batter 1", "batting", 4), ("batter 2", "bowling", 5),
         ("bowler 1", "bowling", 6), ("bowler 2", "bowling", 7), ("bowler 2", "batting", 0)],
        "player string, role string, cluster_number int")
    found = B.labelled_balls(D.latest_balls(feed, ["batter", "bowler"]), labels, feed)
    assert "hashpartitioning(batter" not in found._jdf.queryExecution().toString()
    clusters = {"batter 0": 3, "batter 1": 4, "bowler 1": 6, "bowler 2": 7}
    expected = sorted((i // 100, i % 100, clusters[f"batter {i % 3}"], clusters[f"bowler {i % 4}"])
                      for i in range(2000) if i % 10 and i % 3 < 2 and i % 4 in (1, 2))
    assert sorted((r.match_id, r.seq, r.bat_cluster, r.bowl_cluster) for r in found.collect()) == expected


@pytest.mark.parametrize("size", [50, 500_000])
def test_survival_runs_through_a_batters_matches(spark, feed, monkeypatch, size):
    monkeypatch.setattr(D, "BALLS_PER_TASK", size)
    odd = feed.limit(3).select(F.lit(None).cast("long").alias("match_id"), "innings", "seq", "batter", "bowler", "recorded_at")
    feed = feed.union(odd).union(feed.limit(2).withColumns({"seq": F.col("seq") + 500, "batter": F.lit(None).cast("string")}))
    labels = spark.createDataFrame(
        [("batter 0", "batting", 3), ("batter 1", "batting", 4), ("bowler 1", "bowling", 6), ("bowler 2", "bowling", 7)],
        "player string, role string, cluster_number int")
    cells = spark.createDataFrame([(3, 6, 1, 70), (3, 7, 0, 9), (4, 6, 1, 30), (4, 7, 5, 90)],
                                  "bat_cluster int, bowl_cluster int, dismissals long, balls long")
    survives = {(0, 1): 1 - 1 / 70, (0, 2): 1.0, (1, 1): 1 - 1 / 30, (1, 2): 1 - 5 / 90}
    found = B.survival_curve(D.latest_balls(feed, ["batter", "bowler"]), labels, cells, feed).collect()
    expected, now = {}, {0: 1.0, 1: 1.0}
    for i in range(2000):
        if i % 10 and (i % 3, i % 4) in survives:
            before, now[i % 3] = now[i % 3], now[i % 3] * survives[i % 3, i % 4]
            expected[i // 100, i % 100] = (f"batter {i % 3}", pytest.approx(now[i % 3]), now[i % 3] < 0.5 <= before)
    assert len(found) == len(expected) and sum(r.first_below for r in found) == 2
    assert {(r.match_id, r.seq): (r.batter, r.survival, r.first_below) for r in found} == expected


def test_survival_shuffles_balls_by_batter_once(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan is final before it runs
    try:
        plan = scorecards.survival_curve(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The balls, and the products of the batter's earlier matches.
    assert len(re.findall(r"- Exchange hashpartitioning\(batter#\d+, match_id", plan)) == 2
    assert len(re.findall(r"- ReusedExchange .*hashpartitioning\(batter#\d+, match_id", plan)) == 1
