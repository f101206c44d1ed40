"""Laws the jobs promise: round trips, reruns, order independence, plan shape."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pitchside import sinks
from pitchside.functions.packing import pack_matrix, unpack_matrix
from pitchside.operators import labels as L
from pitchside.operators import matchups as M
from pitchside.plans import ingest, matrix, scorecards, storage
from pitchside.schemas import BATTING_CAREERS, COUNTERS, TABLES
from pitchside.session import run_folder
from pitchside.sources import lineups as S
from pitchside.sources.tables import read_positional, read_stats_csv, read_table
from tests.compare import assert_same_rows


def test_unpack_inverts_pack(spark, sf001):
    cells = matrix.dense_matchup_grid(spark, sf001)
    packed = pack_matrix(cells).withColumn("export_id", F.lit(1).cast("long"))
    unpacked, rejected = unpack_matrix(packed)
    assert rejected.count() == 0
    assert_same_rows(unpacked.drop("export_id").toPandas(), cells.toPandas())


def test_unpack_edge_cases(spark):
    # Made-up packed rows: a row without its final ';', a short cell, a negative counter.
    rows = [(1, "0", "1:0:0:0:0:0:0:0:0:0:1;2:0:0:0:0:0:0:0:0:0:2"),
            (1, "1", "1:2:3;0:0:0:0:0:0:0:0:0:0:0;"),
            (2, "0", "1:0:0:0:0:0:0:0:0:0:-1;")]
    exports = spark.createDataFrame(rows, "export_id long, row_key string, value string")
    cells, rejected = unpack_matrix(exports)
    got = sorted((r.export_id, r.bat_cluster, r.bowl_cluster, r.balls) for r in cells.collect())
    assert got == [(1, 0, 0, 1), (1, 0, 1, 2), (1, 1, 1, 0)]
    assert rejected.count() == 2


def test_matrix_totals_equal_counted_encounters(spark, sf001):
    history = read_table(spark, sf001, "pair_history")
    labels = L.current_labels(read_table(spark, sf001, "assignment_log"), 8)
    cells = M.pooled_cells(spark, history, labels, 8)
    counted = (M.attach_clusters(M.flatten_pair_counts(history), labels)
               .where(F.size("counts") >= 11).select(*M.counters_from_list()))
    a = cells.agg(*[F.sum(c).alias(c) for c in COUNTERS]).first()
    b = counted.agg(*[F.sum(c).alias(c) for c in COUNTERS]).first()
    assert a == b


def test_writers_rerun_to_the_same_state(spark, sf001, tmp_path):
    first = storage.write_assignments_csv(spark, sf001, str(tmp_path / "csv")).toPandas()
    second = storage.write_assignments_csv(spark, sf001, str(tmp_path / "csv")).toPandas()
    assert_same_rows(first, second)
    lines = [line for f in os.listdir(tmp_path / "csv") if f.startswith("part-")
             for line in open(tmp_path / "csv" / f, encoding="utf-8")]
    assert len(lines) == len(first)
    a = storage.load_assignment_tables(spark, sf001, "law_db").toPandas()
    b = storage.load_assignment_tables(spark, sf001, "law_db").toPandas()
    assert_same_rows(a, b)


def test_publish_touches_only_its_table(spark, sf001, tmp_path):
    spark.range(3).write.mode("overwrite").option("path", str(tmp_path / "bystander")) \
        .saveAsTable("bystander")
    first = storage.publish_matrix(spark, sf001, "law_matrix").toPandas()
    second = storage.publish_matrix(spark, sf001, "law_matrix").toPandas()
    assert len(first) == 8
    assert_same_rows(first, second)
    assert spark.table("bystander").count() == 3


def test_merging_the_same_run_twice_changes_nothing(spark, sf001):
    log = read_table(spark, sf001, "assignment_log")
    newest = log.agg(F.max("written_at")).first()[0]
    again = log.unionByName(log.where(F.col("written_at") == F.lit(newest)))
    assert_same_rows(L.merge_label_runs(log).toPandas(), L.merge_label_runs(again).toPandas())


def test_ingest_ignores_input_order_and_split(spark, sf001, tmp_path):
    first = ingest.ingest_deliveries(spark, sf001, str(tmp_path / "a")).toPandas()
    shuffled = tmp_path / "shuffled"
    (read_table(spark, sf001, "deliveries").repartition(7).orderBy(F.rand(3))
     .write.parquet(str(shuffled / "deliveries.parquet")))
    second = ingest.ingest_deliveries(spark, str(shuffled), str(tmp_path / "b")).toPandas()
    assert_same_rows(first, second)


def test_draws_do_not_depend_on_partitioning(spark, sf001):
    before = scorecards.sample_outcomes(spark, sf001).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = scorecards.sample_outcomes(spark, sf001).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert_same_rows(before, after)


def test_scan_stops_on_a_row_that_does_not_fit(spark, tmp_path):
    path = tmp_path / "careers"
    path.mkdir()
    # Made-up career rows; the second has text where a count belongs.
    good = "Aa Bb,XYZ,10,9,1,300,55*,37.5,250,120.0,0,2,30,5,3,0"
    bad = "Cc Dd,XYZ,ten,9,1,300,55,37.5,250,120.0,0,2,30,5,3,0"
    (path / "part.csv").write_text(good + "\n" + bad + "\n", encoding="utf-8")
    with pytest.raises(Exception):
        read_stats_csv(spark, str(path), BATTING_CAREERS).collect()
    (path / "part.csv").write_text(good + "\n", encoding="utf-8")
    assert read_stats_csv(spark, str(path), BATTING_CAREERS).count() == 1


def test_positional_read_rejects_other_column_counts(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "one_column"))
    with pytest.raises(ValueError):
        read_positional(spark, str(tmp_path / "one_column"), BATTING_CAREERS)


def _sheet(batters, bowlers, newline="\n", trailing=""):
    return newline.join(["Batting", *batters, "Bowling", *bowlers]) + trailing


def test_sheet_parsing_edge_cases(spark):
    # Made-up team sheets covering line endings, spacing and a short batting order.
    batters = [f"Player {i}" for i in range(1, 12)]
    bowlers = [f"Bowler {i % 5}" for i in range(20)]
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, 10, "abc", t, _sheet(batters, bowlers, "\r\n", "\r\n\r\n")),
        (2, 10, "abc", t + dt.timedelta(hours=1), _sheet(["  Player   1 "] + batters[1:], bowlers)),
        (3, 10, "xyz", t, _sheet(batters[:10], bowlers)),
    ]
    sheets = spark.createDataFrame(rows, "sheet_id long, match_id long, team string, "
                                         "submitted_at timestamp, body string")
    parsed = S.parse_sheets(sheets)
    long = S.sheet_rows(parsed)
    assert long.where("sheet_id = 1").count() == 31
    assert long.where("sheet_id = 2 AND role = 'batting' AND slot = 1").first().player == "Player 1"
    assert long.where("sheet_id = 1").select("team").distinct().first().team == "ABC"
    assert [r.sheet_id for r in S.invalid_sheets(parsed).collect()] == [3]
    current = S.current_sheets(parsed).collect()
    assert [(r.team, r.sheet_id) for r in current] == [("ABC", 2)]


@pytest.mark.parametrize("job", [scorecards.scorecards, scorecards.delivery_pair_counts,
                                 scorecards.strike_rotation, scorecards.survival_curve,
                                 matrix.matchup_probabilities])
def test_hot_paths_stay_on_the_jvm(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # No window runs over the whole table without a partition key.
    assert "SinglePartition" not in plan


def test_counters_keep_slot_order(spark, sf001):
    row = matrix.flatten_pair_counts(spark, sf001).where(F.size("counts") >= 11).first()
    cols = spark.createDataFrame([row]).select(*M.counters_from_list()).first()
    assert list(cols) == list(row.counts[:11])


def test_snapshot_types_survive(spark, sf001):
    before = L.current_labels(read_table(spark, sf001, "assignment_log"))
    after = sinks.snapshot(spark, before, run_folder(spark, "law_snapshot"))
    assert after.schema == before.schema
    assert_same_rows(after.toPandas(), before.toPandas())


def test_clean_feed_is_bucketed_for_shuffle_free_scorecards(spark, sf001, tmp_path):
    from pitchside.operators import deliveries as D
    clean = ingest.ingest_deliveries(spark, sf001, str(tmp_path / "ingest"), table="law_clean")
    numbered = D.number_deliveries(clean.select("match_id", "innings", "seq", "runs"))
    assert "Exchange" not in numbered._jdf.queryExecution().executedPlan().toString()


def test_clean_feed_is_written_once(spark, tmp_path):
    """Rows made up for the test: two versions and a copy of a ball, nulls, and balls that break each rule."""
    at = [dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)]
    ball = lambda match, innings, seq, runs=1, wicket=0, bowler="b", when=0: (match, innings, seq, "a", None, bowler, runs, wicket, None, None, at[when])
    good = [ball(1, 1, 1, when=1), ball(1, 1, 2), ball(2, 2, 1, 0, 1), ball(None, 1, 1), ball(3, 1, 1, 7)]
    bad = [ball(1, 3, 1), ball(1, None, 1), ball(1, 1, 0), ball(1, 2, 1, 8), ball(2, 1, 1, 0, 2), ball(2, 1, 2, 1, 1), ball(2, 1, 3, bowler=None, when=1)]
    older = [ball(1, 1, 1, 5), ball(2, 1, 3)]
    out = str(tmp_path / "out")
    for name, rows in {"feed": [*good, *bad, *older, *good], "none": []}.items():
        spark.createDataFrame(rows, TABLES["deliveries"]).write.parquet(f"{tmp_path}/{name}/deliveries.parquet")
    clean = ingest.ingest_deliveries(spark, str(tmp_path / "feed"), out, table="law_once", buckets=3)
    assert all("/out/checked/" in file for file in clean.inputFiles())
    assert sorted(map(repr, clean.collect())) == sorted(map(repr, spark.createDataFrame(good, TABLES["deliveries"]).collect()))
    quarantined = ingest.quarantine(spark, "", "deliveries", out)
    assert quarantined.columns == [*clean.columns, "reason"] and quarantined.count() == len(bad)
    again = ingest.ingest_deliveries(spark, str(tmp_path / "none"), out, table="law_once", buckets=4)
    assert (again.count(), ingest.quarantine(spark, "", "deliveries", out).count(), clean.count()) == (0, 0, len(good))


def test_feed_jobs_shuffle_the_feed_once(spark, sf001):
    from pitchside.plans import scorecards
    for job in (scorecards.number_deliveries, scorecards.chase_cutoff, scorecards.innings_totals,
                scorecards.over_scores):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning(match_id") == 1, job.__name__


def test_label_tables_keep_names_exact(spark):
    from pitchside.plans import storage
    names = [" lead", "trail ", "\ttab", "plain"]  # made up for the test
    labels = spark.createDataFrame([(n, "batting", i) for i, n in enumerate(names)],
                                   "player string, role string, cluster_number int")
    tables = storage.load_label_tables(spark, labels, "law_exact_names")
    assert sorted(r.player for r in tables.collect()) == sorted(names)


def test_fraction_in_a_whole_number_column_stops_the_job(spark, tmp_path):
    from pyspark.sql import types as T
    from pitchside.sources.tables import read_positional
    path = str(tmp_path / "stats")
    spark.createDataFrame([(3.0,), (3.7,)], "m double").write.parquet(path)
    schema = T.StructType([T.StructField("matches", T.IntegerType())])
    with pytest.raises(Exception, match="not a whole number"):
        read_positional(spark, path, schema).collect()
