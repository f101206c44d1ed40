"""Exact top-k search by inner product with pivot-table elimination.

Distances from every vector to a set of pivots are computed once. By the
triangle inequality, the largest difference between a query's and a
candidate's pivot distances is a lower bound of their own distance, and with
the vector lengths an upper bound of their inner product. Candidates are
evaluated in the order of that bound until it falls below the k-th best score.
The same bound holds for whole blocks of vectors with similar distances, so
blocks that cannot reach a query's floor are never sent to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.store import beside, keep

SCALE = 256
CHUNK = 512


def quantised(vector: Column) -> Column:
    """Integer components floor(256 x); null if the vector or any component is missing or not finite."""
    wide = vector.cast("array<double>")
    bad = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~bad, F.transform(wide, lambda x: F.floor(x * SCALE).cast("long")))


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Rows of the sample far from each other, each the farthest from those before it.

    They are returned as a chain from one to the nearest left, so that pivots
    with close numbers lie close together.
    """
    chosen = [0] if len(sample) else []
    distance = np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        distance = np.minimum(distance, ((sample - sample[chosen[-1]]) ** 2).sum(1))
        if distance.max() == 0:
            break
        chosen.append(int(distance.argmax()))
    chain = chosen[:1]
    while len(chain) < len(chosen):
        left = [row for row in chosen if row not in chain]
        chain.append(left[int(((sample[left] - sample[chain[-1]]) ** 2).sum(1).argmin())])
    return sample[chain]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every vector to every pivot."""
    squares = (vectors ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                  tables: tuple[np.ndarray, np.ndarray], floors: np.ndarray, k: int) -> Iterator[tuple]:
    """The k best rows of a block for each query: ``(query id, row ids, scores)``.

    ``tables`` holds the pivot distances of queries and rows. ``floors`` are
    scores that k rows elsewhere already reach, so lower ones cannot count.
    """
    lengths = [(x ** 2).sum(1) for x in (queries, rows)]
    slack = 1e-9 * (lengths[0].max(initial=0) + lengths[1].max(initial=0)) + 1e-3
    # Only below 2**53 are sums of products exact as floating-point numbers.
    exact = np.sqrt(lengths[0].max(initial=0)) * np.sqrt(lengths[1].max(initial=0)) * 4 < 2 ** 53
    for q in range(len(queries)):
        apart = np.zeros(len(rows))
        for pivot in range(tables[0].shape[1]):
            np.maximum(apart, np.abs(tables[1][:, pivot] - tables[0][q, pivot]), out=apart)
        bounds = (lengths[0][q] + lengths[1] - apart ** 2) / 2 + slack
        possible = np.flatnonzero((bounds >= floors[q]) & (row_ids != query_ids[q]))
        possible = possible[np.argsort(-bounds[possible])]
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for start in range(0, len(possible), CHUNK):
            if len(ids) == k and bounds[possible[start]] < scores[-1]:
                break
            at = possible[start:start + CHUNK]
            found = (rows[at] @ queries[q] if exact else
                     np.array([sum(int(a) * int(b) for a, b in zip(row, queries[q], strict=True)) for row in rows[at]]))
            ids, scores = np.concatenate((ids, row_ids[at])), np.concatenate((scores, found.astype(np.int64)))
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
        if len(ids):
            yield query_ids[q], ids, scores


def in_blocks(vectors: DataFrame, blocks: int, name: str) -> DataFrame:
    """Deal vectors into about ``blocks`` blocks of similar size, neighbours together, numbered from 0 as ``name``.

    Vectors are ordered by their nearest pivot and their distance to it. Ids
    come last in that order, so equal vectors can be split as well.
    """
    parts = keep(vectors.repartitionByRange(blocks, "pivot", F.array_min("distances"), "vec_id")
                 .withColumn("part", F.spark_partition_id()))
    last = parts.agg(F.max("part")).first()[0] or 0
    return parts.withColumn(name, F.floor(F.col("part") * min(blocks, last + 1) / (last + 1))).drop("part")


def reachable_blocks(queries: DataFrame, rows: DataFrame, pivots: int) -> DataFrame:
    """Pairs ``query_block, row_block`` in which some row may reach the floor of some query."""
    def outline(df: DataFrame, block: str, side: str) -> DataFrame:
        distance = [F.col("distances")[i] for i in range(pivots)]
        return df.groupBy(block).agg(F.array(*map(F.min, distance)).alias(f"{side}_low"),
                                     F.array(*map(F.max, distance)).alias(f"{side}_high"),
                                     F.max("square").alias(f"{side}_square"), F.min("floor").alias(f"{side}_floor"))

    row_outline = keep(outline(rows, "row_block", "row"))
    every_block = F.sequence(F.lit(0).cast("long"), F.lit(row_outline.agg(F.max("row_block")).first()[0]).cast("long"))
    pairs = (outline(queries, "query_block", "query").withColumn("row_block", F.explode(every_block))
             .join(row_outline, "row_block"))
    gaps = [F.greatest(F.col("row_low")[i] - F.col("query_high")[i], F.col("query_low")[i] - F.col("row_high")[i])
            for i in range(pivots)]
    apart = F.array_max(F.array(F.lit(0.0), *gaps))
    squares = F.col("query_square") + F.col("row_square")
    bound = (squares - apart * apart) / 2 + squares * 1e-9 + 1e-3
    return keep(pairs.filter(bound >= F.col("query_floor")).select("query_block", "row_block"))


def top_matches(vectors: DataFrame, k: int = 5, every: int = 50, pivots: int = 32, sample: int = 2048,
                block: int = 8192) -> DataFrame:
    """The k rows with the largest inner product for each query, over all rows.

    Queries are the rows whose ``vec_id`` is divisible by ``every``; a query
    never finds its own id. Returns ``query_id, rank, vec_id, score``, ties to
    the smaller id. Null ids and vectors that are null or hold a null or
    non-finite component take no part. Shorter vectors count as padded with
    zeros. Of several rows with one id, the one with the smallest components
    counts. With fewer than k candidates all are returned.

    Pivot distances are stored with each row. Rows and queries are dealt into
    blocks of about ``block`` neighbours, and only pairs of blocks whose bound
    reaches a query's floor meet, one pair at a time, so memory is bounded. The
    pivots and floors come from a bounded sample of the rows.
    """
    rows = keep(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), quantised(F.col("embedding")).alias("v"))
                .filter("vec_id is not null and v is not null").groupBy("vec_id").agg(F.min("v").alias("v")))
    total, width = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    if not total:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id",
                           F.lit(0).cast("long").alias("score")).limit(0)

    def matrix(column: pd.Series) -> np.ndarray:
        out = np.zeros((len(column), width))
        for i, values in enumerate(column):
            out[i, :len(values)] = values
        return out

    share = min(1.0, sample / total)
    picked = rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30))).toPandas()
    picked = picked.sort_values("vec_id")
    known, known_ids = matrix(picked["v"]), picked["vec_id"].to_numpy()
    pivot_rows = choose_pivots(known, pivots)
    schema = "vec_id long, v array<long>, distances array<double>, pivot int, square double, floor double"

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Distances to all pivots, and for queries the k-th best score within the sample."""
        for batch in batches:
            own, ids = matrix(batch["v"]), batch["vec_id"].to_numpy()
            distances, floors = pivot_distances(own, pivot_rows), np.full(len(ids), -np.inf)
            asking = np.flatnonzero(ids % every == 0)
            if len(known) > k and len(asking):
                scores = own[asking] @ known.T
                scores[ids[asking][:, None] == known_ids] = -np.inf
                least = np.partition(scores, -k, axis=1)[:, -k]
                floors[asking] = least - 1e-12 * np.abs(least) - 1e-3
            yield batch.assign(distances=list(distances), pivot=distances.argmin(1) if len(pivot_rows) else 0,
                               square=(own ** 2).sum(1), floor=floors)

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            tables = np.stack(left["distances"]), np.stack(right["distances"])
            for query, best, score in best_of_block(matrix(left["v"]), left["vec_id"].to_numpy(), matrix(right["v"]),
                                                    right["vec_id"].to_numpy(), tables, left["floor"].to_numpy(), k):
                found.append(pd.DataFrame({"query_id": query, "vec_id": best, "score": score}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    measured = keep(rows.mapInPandas(measure, schema))
    candidates = in_blocks(measured, total // block + 1, "row_block")
    queries = in_blocks(measured.filter(F.col("vec_id") % every == 0), total // every // block + 1, "query_block")
    pairs = beside(reachable_blocks(queries, candidates, len(pivot_rows)))
    keys = ["query_block", "row_block"]
    columns = [*keys, "vec_id", "v", "distances", "floor"]
    # Both sides come from one table; new names for the columns of one side tell them apart.
    asking = queries.join(pairs, "query_block").select(columns).toDF(*columns)
    best = (asking.groupBy(*keys).cogroup(candidates.join(pairs, "row_block").select(columns).groupBy(*keys))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int"), "vec_id", "score"))
