"""Matrix jobs against their SQL statements on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from pitchside.plans import matrix as jobs
from pitchside.plans import matrix_sql as sql
from tests.compare import assert_matches_sql

CASES = [
    ("dedupe_assignments", sql.DEDUPE_ASSIGNMENTS_SQL),
    ("cluster_members", sql.CLUSTER_MEMBERS_SQL),
    ("flatten_pair_counts", sql.FLATTEN_PAIR_COUNTS_SQL),
    ("attach_clusters", sql.ATTACH_CLUSTERS_SQL),
    ("unmatched_players", sql.UNMATCHED_PLAYERS_SQL),
    ("matchup_matrix", sql.MATCHUP_MATRIX_SQL),
    ("dense_matchup_grid", sql.DENSE_MATCHUP_GRID_SQL),
    ("outcome_probabilities", sql.OUTCOME_PROBABILITIES_SQL),
    ("outcome_cdf", sql.OUTCOME_CDF_SQL),
    ("matchup_probabilities", sql.MATCHUP_PROBABILITIES_SQL),
    ("dismissal_rate", sql.DISMISSAL_RATE_SQL),
    ("cell_expected_runs", sql.CELL_EXPECTED_RUNS_SQL),
    ("matchup_backoff", sql.MATCHUP_BACKOFF_SQL),
    ("lookup_matchup_cell", sql.LOOKUP_MATCHUP_CELL_SQL),
    ("lookup_player_cluster", sql.LOOKUP_PLAYER_CLUSTER_SQL),
    ("cell_confidence", sql.CELL_CONFIDENCE_SQL),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, statement):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), statement, data_dir)
