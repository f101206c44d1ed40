"""Ingest jobs: validate raw inputs, quarantine bad rows, write clean tables.

Each job reads with a declared schema, splits rows into clean and
quarantined (with a reason), writes both and returns the clean table read
back. A rerun on the same input gives the same tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside import sinks
from pitchside.functions.text import normalise_names, team_code
from pitchside.operators.deliveries import latest_balls, tasks_for
from pitchside.operators.features import TOLERANCE, rate_checks
from pitchside.session import run_folder
from pitchside.sources.tables import read_table


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, or null when every check holds."""
    reason = F.lit(None).cast("string")
    for ok, why in reversed(checks):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(why)).otherwise(reason)
    return reason


def _write_split(spark: SparkSession, checked: DataFrame, folder: str) -> DataFrame:
    """Write clean rows, each once, and quarantined rows (with reason); return the clean ones.

    The checked rows are written once, with their reason, and split from
    there, so the input is read and shuffled once and nothing is cached. Every
    run writes to a new folder, so earlier results stay readable.
    """
    checked = sinks.snapshot(spark, checked, f"{folder}/checked")
    sinks.save_version(spark, checked.where(F.col("reason").isNotNull()), f"{folder}/quarantine")
    return sinks.snapshot(spark, checked.where(F.col("reason").isNull()).drop("reason").distinct(), f"{folder}/clean")


def _write_split_table(spark: SparkSession, checked: DataFrame, folder: str, table: str, count: int,
                       sort_by: Sequence[str]) -> DataFrame:
    """Write checked rows, copy the quarantined ones (with reason), and make the clean ones table ``table``.

    Clean and quarantined rows are written to folders of their own, in
    ``count`` buckets by the first column of ``sort_by``, and the table lies
    over the clean ones: no clean row is read, shuffled or written again.
    Later jobs that group or window by that column read the table without a
    shuffle. Every run writes to a new folder, so earlier results stay readable.
    """
    folder = sinks.absolute_path(spark, folder)
    version, buckets = uuid.uuid4().hex, sinks.Buckets(count, sort_by, split_by="clean")
    schema = checked.drop("reason").schema
    checked = sinks.snapshot(spark, checked.withColumn("clean", F.col("reason").isNull()), f"{folder}/checked", version, buckets)
    sinks.save_version(spark, checked.where("not clean").drop("clean"), f"{folder}/quarantine")
    return sinks.table_over_buckets(spark, table, f"{folder}/checked/{version}/clean=true", schema, buckets)


def deliveries_checks() -> list[tuple[Column, str]]:
    c = F.col
    return [
        (c("innings").isin(1, 2), "innings is not 1 or 2"),
        (c("seq") >= 1, "seq below 1"),
        (c("runs").between(0, 7), "runs outside 0-7"),
        (c("wicket").isin(0, 1), "wicket is not 0 or 1"),
        (~((c("wicket") == 1) & (c("runs") > 0)), "wicket ball with runs"),
        (c("bowler").isNotNull(), "bowler missing"),
    ]


def ingest_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      table: str = "clean_deliveries", buckets: int = 64) -> DataFrame:
    """Keep the latest version of each ball, quarantine invalid balls, write the clean feed.

    Older versions and exact repeats never reach the output; values are
    passed through unchanged. The clean feed is saved as ``table``, bucketed
    by ``match_id`` and sorted by innings and ball within each bucket: jobs
    that read it window over innings and matches
    without shuffling. Choose ``buckets`` so that one bucket is a few hundred
    megabytes.
    """
    raw = read_table(spark, data_dir, "deliveries")
    # A multiple of the buckets, so that each task has balls of one bucket and these need no second shuffle.
    # A task sorts its balls twice at a time, for the latest versions and for the bucket: it gets half as many.
    tasks = buckets * (2 * tasks_for(raw) // buckets + 1)
    kept = latest_balls(raw, tasks=tasks).select(*raw.columns)
    checked = kept.withColumn("reason", _first_failure(deliveries_checks()))
    return _write_split_table(spark, checked, out_dir or run_folder(spark, "ingest/deliveries", data_dir),
                              table, buckets, ["match_id", "innings", "seq"])


def _career_checks(role: str) -> list[tuple[Column, str]]:
    c = F.col
    checks = [(c("innings") <= c("matches"), "innings above matches")]
    if role == "batting":
        checks.append((c("not_outs") <= c("innings"), "not outs above innings"))
    for rate, expected in rate_checks(role).items():
        checks.append((F.abs(c(rate) - expected) <= TOLERANCE, f"{rate} breaks its formula"))
    return checks


def _ingest_careers(spark: SparkSession, data_dir: str, role: str,
                    out_dir: str | None) -> DataFrame:
    table = f"{role}_careers"
    raw = read_table(spark, data_dir, table)
    normalised = normalise_names(raw, "player").withColumn("team", team_code(F.col("team")))
    checked = normalised.withColumn("reason", _first_failure(_career_checks(role)))
    return _write_split(spark, checked, out_dir or run_folder(spark, f"ingest/{table}", data_dir))


def ingest_batting_careers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalised, validated batting careers; rows breaking the rate formulas quarantined."""
    return _ingest_careers(spark, data_dir, "batting", out_dir)


def ingest_bowling_careers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalised, validated bowling careers; rows breaking the rate formulas quarantined."""
    return _ingest_careers(spark, data_dir, "bowling", out_dir)


def quarantine(spark: SparkSession, data_dir: str, name: str, out_dir: str | None = None) -> DataFrame | None:
    """Rows that the last ingest run of table ``name`` quarantined, with the reason; None before its first run."""
    return sinks.saved_version(spark, f"{out_dir or run_folder(spark, f'ingest/{name}', data_dir)}/quarantine")
