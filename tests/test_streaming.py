"""Streaming jobs: final tables equal the batch results whatever the batches,
stops, restarts or replays."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from pitchside.plans import scorecards
from pitchside.plans.scorecards_sql import STREAM_INNINGS_SCOREBOARD_SQL as SCOREBOARD_SQL
from pitchside.streaming import feeds
from pitchside.streaming.ball_store import BallFeedSync, FeedTable
from tests.compare import assert_same_rows, duckdb_frame


def _split_feed(src_dir: str, out_dir: str, parts: int) -> list[str]:
    """Write the feed in arrival order as ``parts`` files with increasing modification times."""
    table = pq.read_table(os.path.join(src_dir, "deliveries.parquet")).sort_by("recorded_at")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))
        paths.append(path)
    return paths


@pytest.fixture()
def feed_dir(tmp_path, sf0001):
    folder = tmp_path / "feed"
    folder.mkdir()
    _split_feed(sf0001, str(folder), 4)
    return str(folder)


def test_scoreboard_over_many_batches(spark, tmp_path, feed_dir, sf0001):
    board = feeds.run_scoreboard(spark, feed_dir, str(tmp_path / "run"), max_files_per_trigger=1)
    expected = duckdb_frame(SCOREBOARD_SQL, sf0001)
    assert_same_rows(board.toPandas(), expected)


def test_scoreboard_on_odd_rows(spark, tmp_path, odd):
    folder = tmp_path / "feed"
    folder.mkdir()
    _split_feed(odd, str(folder), 3)
    board = feeds.run_scoreboard(spark, str(folder), str(tmp_path / "run"), max_files_per_trigger=1)
    assert_same_rows(board.toPandas(), duckdb_frame(SCOREBOARD_SQL, odd))


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_pair_counts_survive_stop_and_restart(spark, request, tmp_path, which):
    source = request.getfixturevalue(which)
    staged = tmp_path / "all"
    staged.mkdir()
    paths = _split_feed(source, str(staged), 4)
    live = tmp_path / "live"
    live.mkdir()
    root = str(tmp_path / "run")
    for p in paths[:2]:
        os.link(p, live / os.path.basename(p))
    feeds.run_pair_counts(spark, str(live), root, max_files_per_trigger=1)
    for p in paths[2:]:
        os.link(p, live / os.path.basename(p))
    counts = feeds.run_pair_counts(spark, str(live), root, max_files_per_trigger=1)
    assert_same_rows(counts.toPandas(), scorecards.delivery_pair_counts(spark, source).toPandas())


def test_replayed_epoch_counts_once(spark, tmp_path, sf0001):
    """A batch replayed after it failed half-way, or after it ended, changes nothing."""
    feed = spark.read.parquet(os.path.join(sf0001, "deliveries.parquet"))
    first, second = feed.randomSplit([0.5, 0.5], seed=7)
    failures = [None, RuntimeError("stopped between the two tables")]

    def rows(changes, last):
        failure = failures.pop(0) if failures else None
        if failure:
            raise failure
        return feeds.pair_changes(changes, last)

    sync = BallFeedSync(spark, str(tmp_path / "run"), FeedTable("pair_counts", feeds.PAIR_COUNTS_SCHEMA, rows))
    sync.process(first, 0)
    with pytest.raises(RuntimeError):
        sync.process(second, 1)
    sync.process(second, 1)
    sync.process(second, 1)
    counts = feeds.summed(sync.written(), feeds.PAIR_KEY, feeds.COUNTERS).where("balls != 0")
    assert_same_rows(counts.toPandas(), scorecards.delivery_pair_counts(spark, sf0001).toPandas())


def test_registered_job_goes_on_with_new_files_only(spark, tmp_path, sf0001):
    """The second call reads what arrived since the first; a feed written anew starts again."""
    staged, live = tmp_path / "all", tmp_path / "live"
    staged.mkdir()
    live.mkdir()
    paths = _split_feed(sf0001, str(staged), 2)
    os.link(paths[0], live / "deliveries-0.parquet")
    feeds.stream_innings_scoreboard(spark, str(live))
    os.link(paths[1], live / "deliveries-1.parquet")
    board = feeds.stream_innings_scoreboard(spark, str(live))
    assert_same_rows(board.toPandas(), duckdb_frame(SCOREBOARD_SQL, sf0001))
    read = BallFeedSync(spark, feeds._state_folder(spark, "innings", str(live)),
                        FeedTable("scoreboard", feeds.SCOREBOARD_SCHEMA, feeds.innings_changes)).written()
    assert sorted(row["epoch"] for row in read.select("epoch").distinct().collect()) == [0, 1]
    os.utime(live / "deliveries-0.parquet", (2_000_000, 2_000_000))
    os.utime(live / "deliveries-1.parquet", (2_000_010, 2_000_010))
    again = feeds.stream_innings_scoreboard(spark, str(live))
    assert_same_rows(again.toPandas(), duckdb_frame(SCOREBOARD_SQL, sf0001))


def test_matrix_equals_batch_matrix(spark, tmp_path, feed_dir, sf0001):
    from pitchside.operators.labels import current_labels
    from pitchside.sources.tables import read_table
    labels = current_labels(read_table(spark, sf0001, "assignment_log"), 8)
    matrix = feeds.run_matrix(spark, feed_dir, labels, str(tmp_path / "run"), max_files_per_trigger=2)
    assert matrix.count() == 64
    assert_same_rows(matrix.toPandas(), scorecards.delivery_matchup_matrix(spark, sf0001).toPandas())
