"""The command-line runner finds the jobs and writes a result."""

from __future__ import annotations

from pitchside.__main__ import jobs, main


def test_every_job_module_function_is_listed():
    names = jobs()
    for name in ("matchup_probabilities", "match_scorecards", "forecast_fixtures",
                 "segment_batters", "stream_innings_scoreboard", "ingest_deliveries"):
        assert name in names
    assert "segment" not in names


def test_runner_writes_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "cells")
    main(["dismissal_rate", sf0001, "--out", out, "--master", "local[2]"])
    assert spark.read.parquet(out).count() == 64
