"""Pack token sequences of fixed length with little padding.

Documents are cut into full windows and one remainder each. Remainders are
combined by non-negative least squares: among all combinations of up to three
length classes that fill a window exactly, find how often to use each so that
together they consume the histogram of lengths. What rounding leaves over is
packed greedily.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.store import keep, number_rows
from pitchside.llm.tokens import default_vocabulary, token_table
from pitchside.llm.wordhash import blocks

WINDOW = 2048
STEP = 8  # lengths are planned in classes of this many tokens, rounded up


def combinations(full: int) -> np.ndarray:
    """One column per way to fill ``full`` with one to three classes; rows count the classes used."""
    ways = [(full,)] + [(a, full - a) for a in range(1, full // 2 + 1)]
    ways += [(a, b, full - a - b) for a in range(1, full // 3 + 1) for b in range(a, (full - a) // 2 + 1)]
    table = np.zeros((full + 1, len(ways)))
    for column, way in enumerate(ways):
        for part in way:
            table[part, column] += 1
    return table


def least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minimise |a x - b| over x >= 0 with an active set.

    The column that most reduces the error enters the set; columns that would
    turn negative leave it. The error falls with every change, so it ends.
    """
    x = np.zeros(a.shape[1])
    used = np.zeros(a.shape[1], bool)
    best = np.inf
    while True:
        rest = b - a @ x
        error = rest @ rest
        slope = np.where(used, -np.inf, a.T @ rest)
        entering = int(slope.argmax())
        if slope[entering] <= 1e-9 * max(1.0, np.abs(b).max()) or error >= best * (1 - 1e-12):
            return x
        best = error
        used[entering] = True
        while True:
            at = np.flatnonzero(used)
            step = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            if (step > 0).all():
                x[:] = 0
                x[at] = step
                break
            low = step <= 0
            ratio = (x[at][low] / np.maximum(x[at][low] - step[low], 1e-300)).min()
            x[at] += ratio * (step - x[at])
            used[at[(x[at] <= 1e-12 * max(1.0, b.max())) & low]] = False
            x[~used] = 0


def packing_plan(histogram: dict[int, int], full: int) -> list[tuple[int, dict[int, int]]]:
    """How often to use which combination of length classes: ``(times, {class: pieces})``.

    Every piece of the histogram is used exactly once and no combination
    exceeds ``full``.
    """
    left = np.zeros(full + 1, np.int64)
    for size, count in histogram.items():
        left[size] = count
    plan = []
    if left[full]:
        plan.append((int(left[full]), {full: 1}))
        left[full] = 0
    table = combinations(full)[:, 1:]
    wanted = least_squares(table, left.astype(float)) if left.any() else np.zeros(0)
    for column in np.argsort(-wanted, kind="stable"):
        if wanted[column] < 0.5:
            break
        parts = {int(c): int(table[c, column]) for c in np.flatnonzero(table[:, column])}
        times = min(round(wanted[column]), *(int(left[c]) // n for c, n in parts.items()))
        if times > 0:
            plan.append((int(times), parts))
            for c, n in parts.items():
                left[c] -= times * n
    return plan + fill_greedily(left, full)


def fill_greedily(left: np.ndarray, full: int) -> list[tuple[int, dict[int, int]]]:
    """Pack what is ``left``: the longest piece first, then the longest that still fit."""
    left, plan = left.copy(), []
    while left.any():
        room, parts = full, {}
        for c in np.flatnonzero(left)[::-1].tolist():
            n = min(room // c, int(left[c]))
            if n:
                parts[c] = n
                room -= n * c
        times = min(int(left[c]) // n for c, n in parts.items())
        plan.append((times, parts))
        for c, n in parts.items():
            left[c] -= times * n
    return plan


def cut_into_pieces(documents: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Token pieces of every document: ``doc_id, start, length, ids_crc32, doc_tokens``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(vocabulary)
        for batch in batches:
            for first, stop in blocks(batch.column(1)):
                part = batch.slice(first, stop - first)
                ids, bounds = table.encode(part.column(1))
                sizes = np.diff(bounds)
                pieces = -(-sizes // window)
                owner = np.repeat(np.arange(len(sizes)), pieces)
                start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                length = np.minimum(sizes[owner] - start, window)
                begin = bounds[owner] + start
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner)), pa.array(start), pa.array(length),
                     pa.array(sums, pa.int64()), pa.array(sizes[owner])],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(documents: DataFrame, vocabulary: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pack whole documents, each closed by an end token, into windows.

    Returns one row per piece: ``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset``. Null and empty texts are one end token;
    repeated rows are packed once each; an empty table gives no rows.
    """
    spark = documents.sparkSession
    size_class = F.ceil(F.col("length") / STEP).cast("int")
    pieces = keep(cut_into_pieces(documents, vocabulary or default_vocabulary(), window)
                  .withColumn("size_class", size_class))
    histogram = {row["size_class"]: row["count"] for row in pieces.groupBy("size_class").count().collect()}
    ranges, sequence = [], 0
    taken = dict.fromkeys(histogram, 0)
    for times, parts in packing_plan(histogram, window // STEP):
        slot = 0
        for size, n in parts.items():
            ranges.append((size, taken[size], taken[size] + times * n, n, slot, sequence))
            taken[size] += times * n
            slot += n
        sequence += times
    # The plan's size depends on the number of length classes only.
    plan = F.broadcast(spark.createDataFrame(
        ranges, "plan_class int, low long, high long, per_sequence long, slot long, first_sequence long"))
    numbered = number_rows(pieces, ["size_class"], ["doc_id", "start", "ids_crc32", "length"], "rank")
    placed = numbered.join(plan, (F.col("size_class") == F.col("plan_class")) & (F.col("rank") >= F.col("low"))
                           & (F.col("rank") < F.col("high")))
    within = F.col("rank") - F.col("low")
    placed = placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                           (F.col("first_sequence") + F.floor(within / F.col("per_sequence"))).alias("sequence_id"),
                           (F.col("slot") + within % F.col("per_sequence")).alias("slot"))
    earlier = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
            .drop("slot"))
