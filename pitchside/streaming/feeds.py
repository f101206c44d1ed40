"""Streaming jobs over the ball feed: live scoreboard, pair counters and the cluster matrix.

Each job reads the feed as a file stream, keeps its tables current through
``BallFeedSync`` (exactly once across restarts) and, when run to the end of
the available input, returns its final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.operators.labels import current_labels
from pitchside.operators.matchups import CELL_KEY, attach_clusters, cell_grid
from pitchside.schemas import COUNTERS, DELIVERIES
from pitchside.session import checkpoint_root, run_folder
from pitchside.sources.tables import read_table
from pitchside.streaming.ball_store import BallFeedSync, FeedTable

K = 8
PAIR_KEY = ["batter", "bowler"]
COUNTER_FIELDS = [T.StructField(c, T.LongType()) for c in COUNTERS]
PAIR_COUNTS_SCHEMA = T.StructType(
    [T.StructField("batter", T.StringType()), T.StructField("bowler", T.StringType()), *COUNTER_FIELDS])
MATRIX_SCHEMA = T.StructType(
    [T.StructField("bat_cluster", T.IntegerType()), T.StructField("bowl_cluster", T.IntegerType()),
     *COUNTER_FIELDS])
SCOREBOARD_SCHEMA = T.StructType(
    [T.StructField("match_id", T.LongType()), T.StructField("innings", T.IntegerType()),
     T.StructField("balls", T.LongType()), T.StructField("runs", T.LongType()),
     T.StructField("wickets", T.LongType()), T.StructField("last_recorded_at", T.TimestampType())])


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ball feed at ``path`` (a Parquet file, folder or glob) as a stream, in arrival order."""
    reader = spark.readStream.schema(DELIVERIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def signed_counters(changes: DataFrame) -> list:
    """The eleven pair counters of signed ball versions (+1 new, -1 replaced)."""
    s, runs, wicket = F.col("sign"), F.col("runs"), F.col("wicket")
    slots = [F.sum(F.when((runs == 0) & (wicket == 0), s).otherwise(0)).cast("bigint").alias("r0")]
    slots += [F.sum(F.when(runs == i, s).otherwise(0)).cast("bigint").alias(f"r{i}")
              for i in range(1, 8)]
    return slots + [F.sum(s * wicket).cast("bigint").alias("dismissals"),
                    F.sum(s * runs).cast("bigint").alias("runs"),
                    F.sum(s).cast("bigint").alias("balls")]


def innings_changes(changes: DataFrame, last: DataFrame) -> DataFrame:
    """What a batch adds to balls, runs and wickets of each innings, and its latest arrival."""
    sign = F.col("sign")
    return changes.groupBy("match_id", "innings").agg(
        F.sum(sign).alias("balls"), F.sum(sign * F.col("runs")).alias("runs"),
        F.sum(sign * F.col("wicket")).alias("wickets"), F.max("recorded_at").alias("last_recorded_at"))


def pair_changes(changes: DataFrame, last: DataFrame) -> DataFrame:
    """What a batch adds to the counters of each pair; a corrected ball leaves its old ones."""
    return changes.where(F.col("bowler").isNotNull()).groupBy(*PAIR_KEY).agg(*signed_counters(changes))


def summed(rows: DataFrame, keys: list[str], counters: list[str]) -> DataFrame:
    """Counters added up per key."""
    return rows.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in counters])


def matrix_after(labels: DataFrame, k: int = K):
    """The whole k x k matrix after a batch: the one before it plus the labelled changes."""
    def rows(changes: DataFrame, last: DataFrame) -> DataFrame:
        labelled = attach_clusters(changes.where(F.col("bowler").isNotNull()), labels)
        delta = labelled.groupBy(*CELL_KEY).agg(*signed_counters(labelled))
        cells = summed(last.unionByName(delta.select(*last.columns)), CELL_KEY, COUNTERS)
        return (cell_grid(changes.sparkSession, k).join(F.broadcast(cells), CELL_KEY, "left")
                .select(F.col("bat_cluster").cast("int"), F.col("bowl_cluster").cast("int"),
                        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTERS])
                .coalesce(1))
    return rows


def run_scoreboard(spark: SparkSession, source_path: str, root: str,
                   max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Keep live runs, wickets and balls per innings; returns the scoreboard."""
    sync = BallFeedSync(spark, root, FeedTable("scoreboard", SCOREBOARD_SCHEMA, innings_changes))
    sync.run(feed_stream(spark, source_path, max_files_per_trigger), trigger)
    return sync.written().groupBy("match_id", "innings").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("balls", "runs", "wickets")],
        F.max("last_recorded_at").alias("last_recorded_at"))


def run_pair_counts(spark: SparkSession, source_path: str, root: str,
                    max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Maintain batter-against-bowler counters; returns the pairs with at least one ball."""
    sync = BallFeedSync(spark, root, FeedTable("pair_counts", PAIR_COUNTS_SCHEMA, pair_changes))
    sync.run(feed_stream(spark, source_path, max_files_per_trigger), trigger)
    return summed(sync.written(), PAIR_KEY, COUNTERS).where(F.col("balls") != 0)


def run_matrix(spark: SparkSession, source_path: str, labels: DataFrame, root: str,
               max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Keep the k x k cluster matrix current; ``labels`` is a fixed side input."""
    checkpoint_root(spark)
    sync = BallFeedSync(spark, root, FeedTable("matrix", MATRIX_SCHEMA, matrix_after(labels.checkpoint())))
    sync.run(feed_stream(spark, source_path, max_files_per_trigger), trigger)
    latest = sync.written().agg(F.max("epoch")).first()[0]
    return sync.written().where(F.col("epoch") == F.lit(latest)).drop("epoch")


def _feed_path(data_dir: str) -> str:
    # A file stream watches a folder or a glob; a glob lets the feed share a
    # folder with other tables and still pick up new ``deliveries*`` files.
    return f"{data_dir.rstrip('/')}/deliveries*.parquet"


def _state_folder(spark: SparkSession, name: str, data_dir: str, *fixed: str) -> str:
    """State folder of a job over one feed: a later call goes on where the last one stopped.

    New files continue the feed. If its first file or one of the ``fixed``
    inputs was written anew, the job starts again from the beginning.
    """
    def written(path: str, which) -> str:
        # Only the list of files is read, not what is in them.
        files = spark.read.format("binaryFile").load(path)
        return str(files.agg(F.unix_millis(which("modificationTime"))).first()[0])

    since = "-".join([written(_feed_path(data_dir), F.min), *[written(path, F.max) for path in fixed]])
    return run_folder(spark, f"streams/{name}/{since}", data_dir)


def stream_innings_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live innings scoreboard from the feed read as a stream, run to the end of the input."""
    return run_scoreboard(spark, _feed_path(data_dir), _state_folder(spark, "innings", data_dir))


def stream_pair_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counters merged batch by batch into a stored table, run to the end of the input."""
    return run_pair_counts(spark, _feed_path(data_dir), _state_folder(spark, "pairs", data_dir))


def stream_matchup_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 64-cell matrix kept current from the feed, with current labels as side input."""
    labels = current_labels(read_table(spark, data_dir, "assignment_log"), K)
    root = _state_folder(spark, "matrix", data_dir, f"{data_dir.rstrip('/')}/assignment_log.parquet")
    return run_matrix(spark, _feed_path(data_dir), labels, root)
