"""Fuzzy line deduplication: one line stays of each group of similar lines in the corpus.

Lines become sets of character shingles. One-permutation MinHash gives their
signatures, bands of them the candidates, the shingle sets the exact Jaccard
similarity, and a distributed union-find the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.linking import similar_groups
from pitchside.llm.store import beside, keep, mark_likely
from pitchside.llm.wordhash import TextBlock, blocks, mix

SHINGLE = 8
SIMILARITY = 0.8
BANDS, ROWS = 12, 5
BASE = 0x9E3779B97F4A7C15


def character_shingles(texts: pa.Array, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` characters inside one text, and the text's number."""
    texts = texts.cast(pa.large_string()).fill_null("")
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    points = np.frombuffer(TextBlock(texts).data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), sizes)
    # Runs grow by doubling: two neighbouring runs of ``done`` characters make one twice as long.
    total, done = points.astype(np.uint64), 1
    for bit in f"{width:b}"[1:]:
        total = total[:-done] * np.uint64(pow(BASE, done, 1 << 64)) + total[done:]
        done *= 2
        if bit == "1":
            total = total[:-1] * np.uint64(BASE) + points[done:]
            done += 1
    count = len(total)
    inside = owner[:count] == owner[width - 1:width - 1 + count]
    return mix(total[inside]), owner[:count][inside]


def line_signatures(texts: pa.Array, size: int = BANDS * ROWS) -> tuple[np.ndarray, np.ndarray]:
    """MinHash signatures by one permutation, and which texts have one.

    Each shingle falls into one bin and the bin keeps its smallest hash. An
    empty bin takes over the next full one to its right.
    """
    shingles, owner = character_shingles(texts)
    lowest = np.full(len(texts) * size, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(lowest, owner * size + (shingles % np.uint64(size)).astype(np.int64), shingles // np.uint64(size))
    table = lowest.reshape(len(texts), size)
    full = table != np.iinfo(np.uint64).max
    some = np.flatnonzero(full.any(1))
    table, full = table[some], full[some]
    place = np.where(np.concatenate((full, full), 1), np.arange(2 * size), 2 * size)
    following = np.minimum.accumulate(place[:, ::-1], axis=1)[:, ::-1][:, :size]
    away = (following - np.arange(size)).astype(np.uint64)
    return mix(np.take_along_axis(table, following % size, 1) + away * np.uint64(0xD6E8FEB86659FD93)), some


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hash, a weight of 1, and the text's number."""
    shingles, owner = character_shingles(texts)
    keys = mix(shingles + owner.astype(np.uint64))
    # Equal keys are equal shingles of one text, so any of them will do and the faster, unstable sort too.
    order = np.argsort(keys)
    first = order[np.diff(keys[order], prepend=~keys[order[:1]]) != 0]
    return shingles[first], np.ones(len(first), np.int64), owner[first]


def sign_lines(lines: DataFrame) -> DataFrame:
    """Replace the last column, the text, by its band keys; null for a line without a shingle."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in blocks(batch.column(batch.num_columns - 1)):
                part = batch.slice(start, stop - start)
                rows, some = line_signatures(part.column(part.num_columns - 1))
                keys = np.zeros((len(some), BANDS), np.uint64)
                for row in range(ROWS):
                    keys = mix(keys + rows[:, row::ROWS])
                signed = pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), BANDS)
                place = np.full(len(part), -1)
                place[some] = np.arange(len(some))
                bands = signed.cast(pa.list_(pa.int64())).take(pa.array(place, mask=place < 0))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], bands], [*part.schema.names[:-1], "bands"])

    others = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lines.schema.fields[:-1])
    return lines.mapInArrow(sign, f"{others}, bands array<long>")


def dedupe_lines(documents: DataFrame) -> DataFrame:
    """Remove lines that are similar to a line kept elsewhere; adds ``lines_removed``.

    Lines are what line feeds separate, compared without outer white space.
    Two lines are linked when they are equal or the Jaccard similarity of their
    sets of 8-character shingles is 0.8 or more. Of each connected group the
    line of the smallest ``doc_id`` stays, there the first. Blank lines stay.
    All columns are kept, but for an earlier ``lines_removed``; a null text
    stays null; equal rows lose the same lines.
    """
    split = F.split("text", "\n")
    row = [F.col("doc_id").alias("owner"), F.xxhash64("text").alias("version")]
    lines = (documents.select(*row, F.posexplode(split).alias("line_no", "line"))
             .withColumn("text", F.trim("line", F.lit(" \t\r\x0b\x0c"))).filter("text <> ''")
             .select("owner", "version", "line_no", F.xxhash64("text").alias("node"), "text"))
    # Lines are signed where they are read, so that copies merge before any shuffle and no text moves.
    found = keep(sign_lines(lines).groupBy("node").agg(
        F.min(F.struct("owner", "version", "line_no")).alias("first"), F.count("*").alias("times"),
        F.first("bands").alias("bands")))

    def texts_of(wanted: DataFrame) -> DataFrame:
        # Other lines go, and copies of a line merge within each task, before any text is shuffled.
        wanted = keep(wanted)
        found = mark_likely(lines.select("node", "text"), F.col("node"), wanted, "node").filter("likely").drop("likely")
        return found.groupBy("node").agg(F.first("text").alias("text")).join(beside(wanted), "node", "left_semi")

    groups = keep(similar_groups(found.select("node", "bands"), texts_of, shingle_sets, SIMILARITY))
    kept = (groups.join(found, "node").groupBy("component").agg(F.min("first").alias("first")))
    of_group = groups.join(kept, "component").select("node", F.col("first").alias("group_first"))
    # Only lines with a copy or a similar partner can go.
    stays = (found.join(of_group, "node", "left").filter("times > 1 or group_first is not null")
             .select("node", F.coalesce("group_first", "first").alias("stay")))
    here = F.struct("owner", "version", "line_no")
    gone = keep(lines.select("owner", "version", "line_no", "node").join(stays, "node").filter(~here.eqNullSafe(F.col("stay")))
                .groupBy("owner", "version").agg(F.collect_set("line_no").alias("gone")))
    match = F.col("doc_id").eqNullSafe(F.col("owner")) & (F.xxhash64("text") == F.col("version"))
    rest = F.array_join(F.filter(split, lambda line, i: ~F.array_contains("gone", i)), "\n")
    # Only documents that may lose a line meet the removed lines.
    marked = mark_likely(documents.drop("lines_removed"), F.xxhash64("text"), gone, "version")
    whole = marked.filter("not likely")
    return (marked.filter("likely").join(beside(gone), match, "left").unionByName(whole, allowMissingColumns=True)
            .withColumns({"text": F.when(F.col("gone").isNull(), F.col("text")).otherwise(rest),
                          "lines_removed": F.coalesce(F.array_size("gone"), F.lit(0))})
            .drop("owner", "version", "gone", "likely"))
