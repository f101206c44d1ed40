"""Property tests on generated cells, against plain Python computations."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitchside.functions import probability as P
from pitchside.functions.packing import pack_matrix, unpack_matrix
from pitchside.operators import cells as C
from pitchside.operators import clustering as CL
from pitchside.schemas import COUNTERS

counters = st.lists(st.integers(min_value=0, max_value=500), min_size=11, max_size=11)
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _cells(spark, rows):
    data = [(i // 3, i % 3, *c) for i, c in enumerate(rows)]
    return spark.createDataFrame(
        data, "bat_cluster int, bowl_cluster int, " + ", ".join(f"{c} bigint" for c in COUNTERS))


def _python_cdf(c):
    divisor = c[10] - c[8]
    p = [0.125] * 8 if divisor == 0 else [c[i] / divisor for i in range(8)]
    return list(np.cumsum(p))


@SETTINGS
@given(st.lists(counters, min_size=1, max_size=9))
def test_cdf_matches_python_and_never_decreases(spark, rows):
    got = {(r.bat_cluster, r.bowl_cluster): r.cdf for r in C.with_cell_arrays(_cells(spark, rows)).collect()}
    for i, c in enumerate(rows):
        cdf = got[(i // 3, i % 3)]
        if c[10] - c[8] >= 0:
            assert all(b >= a - 1e-12 for a, b in zip(cdf, cdf[1:]))
        assert np.allclose(cdf, _python_cdf(c))


@SETTINGS
@given(st.lists(counters, min_size=1, max_size=9))
def test_unpack_inverts_pack_for_any_counters(spark, rows):
    cells = _cells(spark, rows)
    packed = pack_matrix(cells).withColumn("export_id", F.lit(1).cast("long"))
    unpacked, rejected = unpack_matrix(packed)
    assert rejected.count() == 0
    a = sorted(tuple(r) for r in unpacked.drop("export_id").collect())
    b = sorted(tuple(r) for r in cells.collect())
    assert a == b


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 10**6), st.integers(1, 2), st.integers(1, 130)),
                min_size=1, max_size=20, unique=True))
def test_draws_match_a_python_hash(spark, keys):
    df = spark.createDataFrame(keys, "m long, i int, s int")
    got = {(r.m, r.i, r.s): r.u for r in df.select(
        "m", "i", "s", P.uniform_draw(42, F.col("m"), F.col("i"), F.col("s")).alias("u")).collect()}
    for m, i, s in keys:
        digest = hashlib.md5(f"42:{m}:{i}:{s}".encode()).hexdigest()
        assert got[(m, i, s)] == int(digest[:8], 16) / 2 ** 32


@SETTINGS
@given(st.floats(0, 1), st.lists(st.floats(0, 0.2), min_size=8, max_size=8))
def test_pick_outcome_matches_a_python_scan(spark, u, steps):
    cdf = list(np.cumsum(steps))
    expected = next((i for i in range(1, 8) if cdf[i - 1] < u <= cdf[i]), 0)
    df = spark.createDataFrame([(float(u), [float(x) for x in cdf])], "u double, cdf array<double>")
    assert df.select(P.pick_outcome(F.col("u"), F.col("cdf")).alias("o")).first().o == expected


def test_sweep_cost_equals_brute_force_within_cluster_error(spark):
    rng = np.random.default_rng(11)
    a = rng.normal(0, 1, size=(40, 3))
    b = rng.normal(50, 1, size=(40, 3))
    pts = np.concatenate([a, b])
    pdf = pd.DataFrame({"player": [f"p{i}" for i in range(80)], "f1": pts[:, 0],
                        "f2": pts[:, 1], "f3": pts[:, 2]})
    (k, cost, silhouette), = CL.sweep(spark.createDataFrame(pdf), [2])
    expected = ((a - a.mean(axis=0)) ** 2).sum() + ((b - b.mean(axis=0)) ** 2).sum()
    assert k == 2
    assert abs(cost - expected) <= 1e-6 * expected
    assert silhouette > 0.9
