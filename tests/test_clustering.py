"""K-means jobs: labels and centres must be a stable (fixed-point) partition."""

from __future__ import annotations

import threading

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitchside.operators import clustering as C
from pitchside.plans import segmentation
from pitchside.plans.segmentation_sql import FEATURE_ROWS
from tests.compare import duckdb_frame

FEATURES_SQL = f"WITH {FEATURE_ROWS} SELECT * FROM feature_rows"


def _features(data_dir: str, role: str, scaled: bool = False) -> pd.DataFrame:
    f = duckdb_frame(FEATURES_SQL, data_dir)
    f = f[f.role == role].set_index("player")[["f1", "f2", "f3"]].astype(float)
    if scaled:
        sd = f.std(ddof=1).replace(0.0, 1.0).fillna(1.0)
        f = f / sd
    return f


def assert_stable(features: pd.DataFrame, labels: pd.Series, k: int = 8):
    """Moving every row to the nearest mean of the used labels changes no label."""
    labels = labels.loc[features.index]
    used = sorted(labels.unique())
    means = np.array([features[labels == u].mean().to_numpy() for u in used])
    x = features.to_numpy()
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), [used.index(v) for v in labels]]
    best = d.min(axis=1)
    assert np.all(own <= best * (1 + 1e-9) + 1e-9), "a row is nearer another cluster's mean"
    distinct = len(features.drop_duplicates())
    assert len(used) == min(k, distinct)
    assert set(used) <= set(range(k))


@pytest.mark.parametrize("role,job", [("batting", "segment_batters"), ("bowling", "segment_bowlers")])
@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd"])
def test_segments_are_stable(spark, request, which, role, job):
    data_dir = request.getfixturevalue(which)
    labels = getattr(segmentation, job)(spark, data_dir).toPandas().set_index("player")
    feats = _features(data_dir, role)
    assert len(labels) == len(feats)
    assert_stable(feats, labels["cluster_number"])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scaled_kmeans_is_stable_in_scaled_space(spark, request, which):
    data_dir = request.getfixturevalue(which)
    out = segmentation.scaled_kmeans(spark, data_dir).toPandas()
    for role in ("batting", "bowling"):
        labels = out[out.role == role].set_index("player")["cluster_number"]
        assert_stable(_features(data_dir, role, scaled=True), labels)


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd"])
def test_kmeans_fit_centres_are_means_of_their_rows(spark, request, which):
    data_dir = request.getfixturevalue(which)
    centres = segmentation.kmeans_fit(spark, data_dir).toPandas()
    for role in ("batting", "bowling"):
        c = centres[centres.role == role].sort_values("cluster_number")
        feats = _features(data_dir, role).to_numpy()
        cen = c[["f1", "f2", "f3"]].to_numpy()
        d = ((feats[:, None, :] - cen[None, :, :]) ** 2).sum(axis=2)
        nearest = d.argmin(axis=1)
        assert c["size"].sum() == len(feats)
        assert (c["size"] > 0).all() and len(c) == 8
        for j, row in enumerate(c.itertuples()):
            members = feats[nearest == j]
            assert len(members) == row.size
            np.testing.assert_allclose(members.mean(axis=0), cen[j], rtol=1e-6, atol=1e-9)


def test_lloyd_refine_recovers_separated_blobs(spark):
    rng = np.random.default_rng(3)
    centres = np.array([[0, 0, 0], [100, 0, 0], [0, 100, 0], [0, 0, 100],
                        [100, 100, 0], [100, 0, 100], [0, 100, 100], [100, 100, 100]], float)
    pts = np.concatenate([c + rng.normal(0, 1, size=(30, 3)) for c in centres])
    truth = np.repeat(np.arange(8), 30)
    pdf = pd.DataFrame({"player": [f"p{i}" for i in range(len(pts))],
                        "f1": pts[:, 0], "f2": pts[:, 1], "f3": pts[:, 2]})
    df = spark.createDataFrame(pdf)
    fitted = C.fit_kmeans(df, 8, seed=5)
    labels = C.assign(df, fitted).toPandas().set_index("player").loc[pdf.player, "cluster_number"]
    # Same partition up to renaming of labels.
    pairs = set(zip(truth, labels.to_numpy()))
    assert len(pairs) == 8


def test_refine_splits_until_k_labels_are_used(spark):
    # Start every centre at one point: refinement must re-seed empty clusters.
    pdf = pd.DataFrame({"player": [f"p{i}" for i in range(20)],
                        "f1": [float(i % 10) for i in range(20)], "f2": 0.0, "f3": 0.0})
    df = spark.createDataFrame(pdf)
    fitted = C.lloyd_refine(df, [(0.0, 0.0, 0.0)], 8)
    labels = C.assign(df, fitted).toPandas().set_index("player")["cluster_number"]
    assert_stable(pdf.set_index("player")[["f1", "f2", "f3"]], labels)


def test_centres_have_settled_before_they_are_refined(spark, monkeypatch):
    # Evenly spread rows take more than a hundred steps to settle; refining, which is slow, only confirms the end.
    steps, means = [], C._means
    monkeypatch.setattr(C, "_means", lambda *args: steps.append(1) or means(*args))
    even = spark.range(30_000, numPartitions=2).select(
        F.col("id").cast("double").alias("f1"), F.lit(0.0).alias("f2"), F.lit(0.0).alias("f3")).persist()
    assert len(C.fit_kmeans(even)) == 8
    even.unpersist()
    assert len(steps) <= 3


def test_sweep_fits_several_numbers_of_clusters_at_once(spark, monkeypatch):
    together, fit = threading.Barrier(2, timeout=20), C.KMeans.fit
    monkeypatch.setattr(C.KMeans, "fit", lambda self, rows: together.wait() * 0 or fit(self, rows))
    rows = spark.createDataFrame([(float(i), 0.0, 0.0) for i in range(12)], "f1 double, f2 double, f3 double")
    assert [k for k, _, _ in C.sweep(rows, [2, 3])] == [2, 3]
