"""Joins of a large table with a kept one, and the disk that kept tables leave in use."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from pitchside.llm import lines, store


def test_likely_rows_are_all_that_match_and_few_others(spark):
    wanted = store.keep(spark.range(5000).select(F.xxhash64("id").alias("node")))
    rows = spark.range(50_000).withColumn("hash", F.xxhash64("id"))
    marked = store.mark_likely(rows, F.col("hash"), wanted, "node")
    found = marked.agg(F.count("*"), F.count_if("likely"), F.count_if(F.col("likely") & (F.col("id") < 5000))).first()
    assert found[0] == 50_000 and found[2] == 5000
    assert found[1] < 5000 + 45_000 / 8
    assert not store.mark_likely(rows, F.col("hash"), wanted.limit(0), "node").filter("likely").count()


def test_lines_removed_do_not_depend_on_how_tables_are_joined(spark, monkeypatch):
    # Made up for this test.
    docs = spark.createDataFrame([(i, f"a line that all of the texts have\nonly text {i * i} has this one") for i in range(9)]
                                 + [(9, None), (10, "alone")], "doc_id long, text string")
    expected = sorted(map(tuple, lines.dedupe_lines(docs).collect()))
    monkeypatch.setattr(store, "BROADCAST_ROWS", 0)
    assert sorted(map(tuple, lines.dedupe_lines(docs).collect())) == expected


def test_kept_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files() -> set[str]:
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffle_files()
    kept = store.keep(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count())
    # Files are removed in the background.
    for _ in range(50):
        if not shuffle_files() - before:
            break
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert kept.count() == 7
