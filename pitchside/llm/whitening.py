"""Whitened embeddings: principal components by contour integration.

FEAST (Polizzi 2009) finds all eigenvectors whose eigenvalues lie in an
interval. Integrating the resolvent of the covariance along a circle around the
interval, by quadrature of complex shifted solves, projects onto them.
Rayleigh-Ritz then separates them, and the inertia of the shifted matrix tells
how many there must be, so none can be missed.

Spark forms the covariance from all vectors; only matrices of the size of one
vector squared reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.store import keep
from pitchside.llm.topk import quantised

COMPONENTS = 4
NODES = 8
ROUNDS = 60
# Numbers converted at a time, so that memory does not grow with the vectors' length.
CHUNK = 1 << 20


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Main and side diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    work = matrix.astype(float)
    for column in range(len(work) - 2):
        mirror = work[column + 1:, column].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            work[column + 1:] -= 2 * np.outer(mirror, mirror @ work[column + 1:])
            work[:, column + 1:] -= 2 * np.outer(work[:, column + 1:] @ mirror, mirror)
    return np.diag(work).copy(), np.diag(work, -1).copy()


def count_above(diagonals: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix."""
    main, side = diagonals
    tiny = np.finfo(float).eps * max(np.abs(main).max(), np.abs(side).max(initial=0), np.finfo(float).tiny)
    pivot, above = np.inf, 0
    for value, link in zip(main, [0.0, *side], strict=True):
        pivot = value - shift - link * link / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def feast(matrix: np.ndarray, low: float, high: float, inside: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``inside`` eigenvalues between ``low`` and ``high``, falling, and their unit eigenvectors."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    places, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (places + 1))
    block = np.random.default_rng(0).standard_normal((size, min(size, 2 * inside + 4)))
    scale, before = np.linalg.norm(matrix), np.inf
    for _ in range(ROUNDS):
        projected = np.zeros_like(block)
        for turn, weight in zip(turns, weights, strict=True):
            shifted = (centre + radius * turn) * np.eye(size) - matrix
            projected += weight / 2 * (radius * turn * np.linalg.solve(shifted, block)).real
        basis = np.linalg.qr(projected)[0]
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ inner
        found = np.flatnonzero((values > low) & (values < high))[::-1]
        error = np.linalg.norm(matrix @ block[:, found] - block[:, found] * values[found], axis=0).max(initial=0) / scale
        # Rounding ends the progress somewhere below 1e-13.
        if len(found) == inside and error < 1e-12 and error >= before / 2:
            return values[found], block[:, found]
        before = error
    raise ArithmeticError(f"{len(found)} of {inside} eigenvalues found between {low} and {high}, error {error}")


def largest_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` eigenvalues, falling, and their eigenvectors; zero ones are left out."""
    diagonals = tridiagonal(covariance)
    reach = np.abs(diagonals[0]).max(initial=0) + 2 * np.abs(diagonals[1]).max(initial=0)
    noise = len(covariance) * np.finfo(float).eps * reach
    count = min(count, count_above(diagonals, noise)) if reach else 0
    if not count:
        return np.zeros(0), np.zeros((len(covariance), 0))
    # A bound with as many eigenvalues above it; if several are equal there, one with all of them.
    low, top = noise, reach * (1 + 1e-9)
    above, high = count_above(diagonals, low), top
    while above > count and top - low > noise:
        middle = (low + top) / 2
        beyond = count_above(diagonals, middle)
        if beyond >= count:
            low, above = middle, beyond
        else:
            top = middle
    values, vectors = feast(covariance, low, high, above)
    return values[:count], vectors[:, :count]


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of the batches with their last column, arrays of ``width`` numbers, as a matrix."""
    rows = max(CHUNK // width, 1)
    for batch in batches:
        for start in range(0, len(batch), rows):
            part = batch.slice(start, rows)
            yield part, part.column(part.num_columns - 1).flatten().to_numpy().reshape(-1, width)


def add_up(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all blocks of vectors.

    Each task adds up its own blocks to one row; 32 tasks, then one, add up these.
    """
    def total(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        sums = None
        for block in blocks:
            sums = block if sums is None else sums + block
        if sums is not None:
            yield pa.RecordBatch.from_arrays([pa.array([sums.ravel()])], ["sums"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from total(part(rows) for _, rows in _matrices(batches, width))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from total(row.values.to_numpy() for batch in batches for row in batch.column(0))

    row = f"sums array<{kind}>"
    sums = vectors.mapInArrow(first, row).repartition(32).mapInArrow(merge, row).repartition(1).mapInArrow(merge, row)
    return np.array(sums.first()[0])


def centred(rows: np.ndarray, total: int, sums: np.ndarray) -> np.ndarray:
    """The rows less their mean ``sums / total``, rounded only once where the numbers allow."""
    if total * (np.abs(rows).max(initial=0) + 1.0) + np.abs(sums).max(initial=0) < 2 ** 62:
        return (rows * total - sums) / total
    return rows - sums / total


def deviations(rows: np.ndarray, total: int, sums: np.ndarray) -> list[int | None]:
    """The exact sum of ``(total * x - sums) ** 2`` of each row; None where 64 bits do not hold it."""
    largest = total * (np.abs(rows).max(initial=0) + 1.0) + np.abs(sums).max(initial=0)
    if largest ** 2 * rows.shape[1] < 2 ** 62:
        return ((rows * total - sums) ** 2).sum(1).tolist()
    exact = ((rows.astype(object) * total - sums.astype(object)) ** 2).sum(1)
    return [int(value) if value < 2 ** 63 else None for value in exact]


def whitened_components(vectors: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Each vector on the ``count`` largest principal components, scaled to unit variance.

    Components become integers floor(256 x). Mean and covariance are those of
    the distinct vectors. Returns ``vec_id, component`` (from 1), ``n`` (distinct
    vectors), ``deviation`` (exact squared distance from the mean, times n
    squared; null beyond 64 bits), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error`` (how far the covariance of the
    whitened vectors, measured over them, is from the identity).

    Vectors that are null or hold a null or non-finite component are left out;
    shorter ones count as padded with zeros. Repeated rows and null ids are
    returned like others. Directions without variance are no components, so an
    empty table or equal vectors give no rows.
    """
    rows = keep(vectors.select("vec_id", quantised(F.col("embedding")).alias("v")).filter("v is not null"))
    width, least = rows.agg(F.max(F.size("v")), F.min(F.size("v"))).first()
    id_type = rows.schema["vec_id"].dataType.simpleString()
    result = (f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if not width:
        return rows.sparkSession.createDataFrame([], result)
    if least < width:
        zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v"))
        rows = rows.withColumn("v", F.concat("v", zeros))
    distinct = keep(rows.select("v").distinct())
    total, *sums = add_up(distinct, width, lambda x: np.concatenate(([len(x)], x.sum(0))), "long").tolist()
    sums = np.array(sums)

    def scatter(x: np.ndarray) -> np.ndarray:
        apart = centred(x, total, sums)
        return apart.T @ apart

    covariance = add_up(distinct, width, scatter, "double").reshape(width, width) / total
    covariance = (covariance + covariance.T) / 2
    values, directions = largest_components(covariance, count)
    if not len(values):
        return rows.sparkSession.createDataFrame([], result)
    scaled = directions / np.sqrt(values)

    def whitened_scatter(x: np.ndarray) -> np.ndarray:
        white = centred(x, total, sums) @ scaled
        return white.T @ white

    spread = add_up(distinct, width, whitened_scatter, "double").reshape(len(values), -1) / total
    error = float(np.abs(spread - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches, width):
            each = np.repeat(np.arange(len(x)), len(values))
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), total)), pa.array(deviations(x, total, sums), pa.int64()).take(pa.array(each)),
                pa.array((centred(x, total, sums) @ scaled).ravel()), pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(each), error))], [field.split()[0] for field in result.split(", ")])

    return rows.mapInArrow(project, result)
