"""Whitened embeddings against numpy's own eigenvectors and exact integers."""

from __future__ import annotations

import numpy as np
import pytest

from pitchside.llm import whitening

VECTORS = "vec_id long, embedding array<float>, component int"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 0)
                                  for i, v in enumerate(vectors)], VECTORS)


@pytest.mark.parametrize("spectrum", [[2], [5, 3, 1], [1] * 6, [4, 4, 4, 4, 4, 1], [3, 2, 0, 0, 0], [1e9, 1, 1e-3, 1e-3, 1e-3, 1e-3],
                                      np.linspace(1, 1.01, 80)])
def test_components_are_the_largest_eigenpairs(spectrum):
    turned = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum),) * 2))[0]
    matrix = (turned * spectrum) @ turned.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.largest_components(matrix, 4)
    want = [x for x in sorted(spectrum, reverse=True)[:4] if x > 0]
    assert np.allclose(values, want, atol=1e-12 * max(spectrum))
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * max(spectrum))
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)


def test_counts_of_eigenvalues_are_exact():
    matrix = np.diag([1.0, 2, 2, 5]) + 0
    assert [whitening.count_above(whitening.tridiagonal(matrix), x) for x in (0, 1.5, 3, 6)] == [4, 3, 1, 0]


def test_vectors_are_white_over_the_distinct_ones(spark):
    rng = np.random.default_rng(2)
    vectors = list((rng.standard_normal((200, 6)) * [3, 2, 1.5, 1, 0.5, 0.1] + 7).tolist())
    vectors += [vectors[0]] * 50 + [None, [1, None, 0, 0, 0, 0], [float("nan")] * 6, [1, 2, 3]]
    rows = whitening.whitened_components(table(spark, vectors)).toPandas().sort_values(["vec_id", "component"])
    whole = np.array([*vectors[:250], [1, 2, 3, 0, 0, 0]], np.float32).astype(float)
    x = np.floor(256 * whole).astype(int)
    fit = np.unique(x, axis=0)
    assert set(rows["n"]) == {len(fit)} == {201}
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[:1:-1], directions[:, :1:-1]
    white = (x - fit.mean(0)) @ directions / np.sqrt(values)
    found = rows["whitened"].to_numpy().reshape(-1, 4)
    assert rows["vec_id"].unique().tolist() == [*range(250), 253]
    assert np.allclose(found, white * np.sign((found * white).sum(0)), atol=1e-9)
    assert rows["deviation"].tolist() == np.repeat(((201 * x - fit.sum(0)) ** 2).sum(1), 4).tolist()
    assert np.allclose(rows["explained"].to_numpy()[:4], values / np.cov(fit.T, bias=True).trace())
    assert 0 <= rows["identity_error"].iloc[0] < 1e-10


def test_deviation_beyond_64_bits_is_null():
    rows = np.array([[3], [2 ** 40]])
    assert whitening.deviations(rows, 10, np.array([5])) == [625, None]


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1, 2]], [[1, 2]] * 5])
def test_without_variance_there_are_no_components(spark, vectors):
    assert whitening.whitened_components(table(spark, vectors)).count() == 0
