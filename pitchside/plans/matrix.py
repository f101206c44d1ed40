"""Jobs over the pooled cluster-against-cluster matrix.

Each job takes a Spark session and the folder holding the input tables,
and returns a DataFrame (lazy unless the job has to write something).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside import sinks
from pitchside.functions.packing import pack_matrix
from pitchside.operators import cells as C
from pitchside.operators import labels as L
from pitchside.operators import matchups as M
from pitchside.session import run_folder
from pitchside.sources.tables import read_table

K = 8


def _labels(spark: SparkSession, data_dir: str, k: int | None = K) -> DataFrame:
    return L.current_labels(read_table(spark, data_dir, "assignment_log"), k)


def _cells(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    return M.pooled_cells(spark, read_table(spark, data_dir, "pair_history"),
                          _labels(spark, data_dir, k), k)


def dedupe_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current label per player and role; labels outside 0..7 kept."""
    return _labels(spark, data_dir, None)


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted members of every used cluster of each role."""
    return L.cluster_members(_labels(spark, data_dir, None))


def flatten_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per head-to-head encounter with its counter list."""
    return M.flatten_pair_counts(read_table(spark, data_dir, "pair_history"))


def attach_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters whose batter and bowler both have a current label (any value)."""
    enc = M.flatten_pair_counts(read_table(spark, data_dir, "pair_history"))
    return (M.attach_clusters(enc, _labels(spark, data_dir, None))
            .select("batter", "pos", "bowler", "bat_cluster", "bowl_cluster"))


def unmatched_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players named in history without a usable (0..7) current label."""
    return M.unmatched_players(read_table(spark, data_dir, "pair_history"),
                               _labels(spark, data_dir, K))


def matchup_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed counters of every observed cluster pair (any label value)."""
    enc = M.flatten_pair_counts(read_table(spark, data_dir, "pair_history"))
    return M.matchup_matrix(M.attach_clusters(enc, _labels(spark, data_dir, None)))


def dense_matchup_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 64 cells, zeros where no labelled encounter was seen."""
    return _cells(spark, data_dir)


def outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell and outcome 0..7, the per-ball probability."""
    return C.outcome_table(_cells(spark, data_dir), with_cdf=False)


def outcome_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell and outcome, the cumulative probability bound."""
    return C.outcome_table(_cells(spark, data_dir), with_p=False)


def matchup_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each batter kind against each bowler kind, the chance of each outcome (512 rows)."""
    return C.outcome_table(_cells(spark, data_dir))


def dismissal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ball survival of every cell."""
    return C.cell_survival(_cells(spark, data_dir))


def cell_expected_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected runs per ball, survival and expected out ball per cell."""
    return C.cell_summary(_cells(spark, data_dir))


def matchup_backoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled pair of the feed with its cluster cell's counters."""
    pairs = M.distinct_pairs(read_table(spark, data_dir, "deliveries"))
    return M.matchup_backoff(pairs, _labels(spark, data_dir, K), _cells(spark, data_dir))


def lookup_matchup_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters of each cluster pair that meets in the feed."""
    pairs = M.distinct_pairs(read_table(spark, data_dir, "deliveries"))
    return M.meeting_cells(pairs, _labels(spark, data_dir, K), _cells(spark, data_dir))


def lookup_player_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current batting label of every batter in the feed."""
    batters = read_table(spark, data_dir, "deliveries").select(F.col("batter").alias("player")).distinct()
    labels = L.role_labels(_labels(spark, data_dir, K), "batting", "player", "cluster_number")
    return batters.join(labels, "player")


def published_cells(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The cells that ``build_matchup_matrix`` last saved for this input folder; None before its first run."""
    return sinks.saved_version(spark, run_folder(spark, "snapshots/matchup_matrix", data_dir))


def build_matchup_matrix(spark: SparkSession, data_dir: str,
                         table: str = "matchup_matrix_rows") -> DataFrame:
    """Pool head-to-head history into the 64 cells, publish them and keep a snapshot.

    Writes three things: the encounters left out (unlabelled player or short
    counter list) with a reason, one packed row per batter cluster into
    ``table`` (replacing only that table's rows), and the long-form matrix as
    a snapshot the forecast jobs can read. Returns the snapshot.
    """
    history = read_table(spark, data_dir, "pair_history")
    labels = _labels(spark, data_dir, K)
    cells = sinks.snapshot(spark, M.pooled_cells(spark, history, labels, K),
                           run_folder(spark, "snapshots/matchup_matrix", data_dir))
    sinks.save_version(spark, M.left_out_encounters(history, labels),
                       run_folder(spark, "snapshots/matchup_matrix_left_out", data_dir))
    sinks.write_table(spark, pack_matrix(cells), table, run_folder(spark, f"tables/{table}", data_dir))
    return cells


def left_out_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters the pooled matrix does not count, with the reason."""
    return M.left_out_encounters(read_table(spark, data_dir, "pair_history"), _labels(spark, data_dir, K))


def cell_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters, distinct pairs and balls behind each of the 64 pooled cells."""
    return M.cell_support(spark, read_table(spark, data_dir, "pair_history"),
                          _labels(spark, data_dir, K), K)
