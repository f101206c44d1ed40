"""Jobs that move labels and matrices between stages: files, tables, snapshots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside import sinks
from pitchside.functions.packing import pack_matrix, unpack_matrix
from pitchside.operators import labels as L
from pitchside.operators import matchups as M
from pitchside.schemas import BATTING_CAREERS
from pitchside.session import run_folder
from pitchside.sources.tables import read_positional, read_table, table_path

K = 8


def _current(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    return L.current_labels(read_table(spark, data_dir, "assignment_log"), k)


def scan_stats_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped batting career rows by position with the declared 16-column schema.

    Every row is kept as stored; a value that does not fit its type stops the job.
    """
    return read_positional(spark, table_path(data_dir, "batting_careers"), BATTING_CAREERS)


def scan_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested head-to-head history with its declared nested schema, unchanged."""
    return read_table(spark, data_dir, "pair_history")


def scan_assignment_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored label row, unchanged."""
    return read_table(spark, data_dir, "assignment_log")


def write_assignments_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write current batting labels as a headerless CSV folder and read it back."""
    path = path or run_folder(spark, "assignments/batting_csv", data_dir)
    batting = (_current(spark, data_dir).where(F.col("role") == "batting")
               .select("player", "cluster_number"))
    sinks.write_label_csv(batting, path)
    return sinks.read_label_csv(spark, path)


def snapshot_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save current labels of both roles as a snapshot and reload it."""
    return sinks.snapshot(spark, _current(spark, data_dir), run_folder(spark, "snapshots/current_labels", data_dir))


def load_label_tables(spark: SparkSession, labels: DataFrame, database: str,
                      location: str | None = None) -> DataFrame:
    """Recreate ``database`` with a batters' and a bowlers' comma-delimited table and load them.

    Only the named database is dropped and created. Returns both tables read
    back with a ``role`` column.
    """
    location = location or run_folder(spark, f"databases/{database}-{uuid.uuid4().hex}")
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    exact = ", ".join(f"{option} '{value}'" for option, value in sinks.EXACT_TEXT.items())
    out = []
    for role, table in (("batting", "batters"), ("bowling", "bowlers")):
        name = f"{database}.{table}"
        spark.sql(f"CREATE TABLE {name} (player STRING, cluster_number INT) "
                  f"USING csv OPTIONS (delimiter ',', header 'false', {exact})")
        (labels.where(F.col("role") == role).select("player", "cluster_number")
         .write.insertInto(name, overwrite=True))
        out.append(spark.table(name).select("player", F.lit(role).alias("role"), "cluster_number"))
    return out[0].unionByName(out[1])


def load_assignment_tables(spark: SparkSession, data_dir: str,
                           database: str = "player_assignments") -> DataFrame:
    """Load current labels into the batters' and bowlers' tables and read both back."""
    return load_label_tables(spark, _current(spark, data_dir), database)


def upsert_assignments(spark: SparkSession, data_dir: str,
                       table: str = "current_assignments") -> DataFrame:
    """Merge the newest labelling run into earlier labels; readers switch to the new version."""
    merged = L.merge_label_runs(read_table(spark, data_dir, "assignment_log"))
    return sinks.write_table(spark, merged, table, run_folder(spark, f"tables/{table}", data_dir))


def pack_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pooled matrix as one packed text row per batter cluster."""
    cells = M.pooled_cells(spark, read_table(spark, data_dir, "pair_history"),
                           _current(spark, data_dir, K), K)
    return pack_matrix(cells)


def publish_matrix(spark: SparkSession, data_dir: str, table: str = "matchup_matrix_rows") -> DataFrame:
    """Publish the packed matrix rows to ``table``, replacing only that table's rows."""
    return sinks.write_table(spark, pack_matrix_rows(spark, data_dir), table, run_folder(spark, f"tables/{table}", data_dir))


def unpack_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported packed rows as typed cells; cells without eleven counters are rejected."""
    return unpack_matrix(read_table(spark, data_dir, "matrix_exports"))[0]


def rejected_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported cells that do not hold eleven non-negative integer counters."""
    return unpack_matrix(read_table(spark, data_dir, "matrix_exports"))[1]
