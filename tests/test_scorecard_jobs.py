"""Scorecard jobs against their SQL statements on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from pitchside.plans import scorecards as jobs
from pitchside.plans import scorecards_sql as sql
from tests.compare import assert_matches_sql

CASES = [
    ("innings_totals", sql.INNINGS_TOTALS_SQL),
    ("batter_scores", sql.BATTER_SCORES_SQL),
    ("number_deliveries", sql.NUMBER_DELIVERIES_SQL),
    ("over_scores", sql.OVER_SCORES_SQL),
    ("fall_of_wickets", sql.FALL_OF_WICKETS_SQL),
    ("innings_cutoff", sql.INNINGS_CUTOFF_SQL),
    ("chase_cutoff", sql.CHASE_CUTOFF_SQL),
    ("top_scorer", sql.TOP_SCORER_SQL),
    ("match_result", sql.MATCH_RESULT_SQL),
    ("scorecards", sql.MATCH_SCORECARDS_SQL),
    ("batting_sides", sql.BATTING_SIDES_SQL),
    ("scan_lineups", sql.SCAN_LINEUPS_SQL),
    ("bowler_for_over", sql.BOWLER_FOR_OVER_SQL),
    ("strike_rotation", sql.STRIKE_ROTATION_SQL),
    ("delivery_pair_counts", sql.DELIVERY_PAIR_COUNTS_SQL),
    ("delivery_matchup_matrix", sql.DELIVERY_MATCHUP_MATRIX_SQL),
    ("delivery_batting_features", sql.DELIVERY_BATTING_FEATURES_SQL),
    ("delivery_bowling_features", sql.DELIVERY_BOWLING_FEATURES_SQL),
    ("sample_outcomes", sql.SAMPLE_OUTCOMES_SQL),
    ("survival_curve", sql.SURVIVAL_CURVE_SQL),
    ("batter_cluster_counts", sql.BATTER_CLUSTER_COUNTS_SQL),
    ("bowler_over_economy", sql.BOWLER_OVER_ECONOMY_SQL),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, statement):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), statement, data_dir)
