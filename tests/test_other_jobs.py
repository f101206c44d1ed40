"""Forecast, segmentation, storage and ingest jobs against their SQL statements."""

from __future__ import annotations

import pytest

from pitchside.plans import forecasting, ingest, segmentation, storage
from pitchside.plans import forecasting_sql as fsql
from pitchside.plans import segmentation_sql as gsql
from pitchside.plans import storage_sql as ssql
from tests.compare import assert_matches_sql

CASES = [
    (forecasting.fixture_matchups, fsql.FIXTURE_MATCHUPS_SQL),
    (forecasting.cold_start_pairs, fsql.COLD_START_PAIRS_SQL),
    (forecasting.lineup_forecast, fsql.LINEUP_FORECAST_SQL),
    (forecasting.forecast_fixtures, fsql.FORECAST_FIXTURES_SQL),
    (forecasting.forecast_accuracy, fsql.FORECAST_ACCURACY_SQL),
    (forecasting.forecast_accuracy_by_season, fsql.FORECAST_ACCURACY_BY_SEASON_SQL),
    (segmentation.project_features, gsql.PROJECT_FEATURES_SQL),
    (segmentation.stat_formula_violations, gsql.STAT_FORMULA_VIOLATIONS_SQL),
    (segmentation.assign_clusters, gsql.ASSIGN_CLUSTERS_SQL),
    (segmentation.assigned_center, gsql.ASSIGNED_CENTER_SQL),
    (segmentation.cluster_profiles, gsql.CLUSTER_PROFILES_SQL),
    (storage.scan_stats_csv, ssql.SCAN_STATS_CSV_SQL),
    (storage.scan_pair_counts, ssql.SCAN_PAIR_COUNTS_SQL),
    (storage.scan_assignment_tables, ssql.SCAN_ASSIGNMENT_TABLES_SQL),
    (storage.write_assignments_csv, ssql.WRITE_ASSIGNMENTS_CSV_SQL),
    (storage.snapshot_roundtrip, ssql.SNAPSHOT_ROUNDTRIP_SQL),
    (storage.load_assignment_tables, ssql.LOAD_ASSIGNMENT_TABLES_SQL),
    (storage.upsert_assignments, ssql.UPSERT_ASSIGNMENTS_SQL),
    (storage.pack_matrix_rows, ssql.PACK_MATRIX_ROWS_SQL),
    (storage.publish_matrix, ssql.PACK_MATRIX_ROWS_SQL),
    (storage.unpack_matrix_rows, ssql.UNPACK_MATRIX_ROWS_SQL),
    (ingest.ingest_deliveries, ssql.INGEST_DELIVERIES_SQL),
    (ingest.ingest_batting_careers, ssql.INGEST_BATTING_CAREERS_SQL),
    (ingest.ingest_bowling_careers, ssql.INGEST_BOWLING_CAREERS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, statement):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), statement, data_dir)
