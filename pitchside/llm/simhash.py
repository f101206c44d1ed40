"""Documents with nearly the same SimHash fingerprint, found on a grid of bit counts.

A 64-bit fingerprint becomes 16 counts, one per segment of four bits. One
changed bit moves one count by one, so the Manhattan distance of two count
vectors never exceeds the number of differing bits. Fingerprints that differ in
two bits at most therefore share a grid cell that lies within one step of both.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pitchside.llm.linking import connected_components
from pitchside.llm.store import keep
from pitchside.llm.wordhash import pieces

WORDS = 3
SEED = 42
NEAR = 2
SEGMENT = 4
_SPACE = re.compile(rb"[\x09-\x0D\x20]")


def fingerprint(text: bytes) -> int:
    """SimHash of a UTF-8 text over its windows of three words; 0 for a text without a word.

    A bit is set if more than half of the windows' hashes have it. Only A to Z
    are lower-cased. A text of one or two words has one window.
    """
    ones, total, words = np.zeros(64, np.int64), 0, []
    for piece in pieces(text, _SPACE):
        # For bytes, lower() and split() know ASCII letters and white space only.
        words = words[1 - WORDS:] + piece.lower().split()
        hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, zip(*(words[i:] for i in range(WORDS)))), repeat(SEED)),
                             np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
        total += len(hashes)
    if not total:
        return xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def sign_documents(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long) of every row; a null text counts as empty."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            marks = np.fromiter((fingerprint(text.as_py() or b"") for text in texts), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(sign, f"doc_id {id_type}, fingerprint long")


def bit_counts(fingerprint: Column) -> Column:
    """The number of set bits in each segment of four, packed into the same four bits."""
    ones = F.lit(0x1111111111111111)
    parts = [F.shiftrightunsigned(fingerprint, i).bitwiseAND(ones) for i in range(SEGMENT)]
    return parts[0] + parts[1] + parts[2] + parts[3]


def nearby_cells(counts: Column) -> Column:
    """The cell of packed counts and all cells one step away."""
    cells = [counts]
    for low in range(0, 64, SEGMENT):
        count = F.shiftright(counts, low).bitwiseAND(F.lit(15))
        cells += [F.when(count < SEGMENT, counts + F.lit(1 << low)), F.when(count > 0, counts - F.lit(1 << low))]
    return F.array_compact(F.array(*cells))


def close_pairs(fingerprints: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all distinct fingerprints with at most two differing bits.

    Each fingerprint enters its own cell and every cell one step away. A cell
    with two members holds one candidate pair, checked exactly. Members of
    fuller cells go on to a grid with segments of a single bit. There a cell is
    itself a fingerprint and holds at most 65 members, all one bit from it, so
    they are linked without comparing them in pairs. Work therefore stays in
    proportion to the number of fingerprints, however crowded some cells are.
    """
    mark = F.col("fingerprint")
    placed = fingerprints.select(mark, F.explode(nearby_cells(bit_counts(mark))).alias("cell"))
    shared = keep(placed.groupBy("cell").agg(F.count("*").alias("members"), F.min(mark).alias("a"), F.max(mark).alias("b"))
                  .filter("members > 1"))
    pairs = shared.filter((F.col("members") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= NEAR))
    crowd = placed.join(shared.filter("members > 2").select("cell"), "cell", "left_semi").select(mark).distinct()
    flipped = F.array(mark, *(mark.bitwiseXOR(F.lit(1 << bit if bit < 63 else -1 << 63)) for bit in range(64)))
    exact = (crowd.select(mark, F.explode(flipped).alias("cell")).groupBy("cell").agg(F.collect_list(mark).alias("members"))
             .filter(F.size("members") > 1))
    stars = exact.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).filter("a <> b")
    return pairs.select("a", "b").union(stars).distinct()


def fingerprint_groups(documents: DataFrame) -> DataFrame:
    """Fingerprint and component of every document: ``doc_id, fingerprint, component_id``.

    Documents are linked when their fingerprints differ in at most two bits,
    and ``component_id`` is the smallest id that links lead to. The fingerprint
    is written as 16 hexadecimal digits. Null texts and texts without a word
    have fingerprint zero and are linked like others. Every row is returned,
    repeated ones too; a row without an id joins its component, whose id is
    null if no row has one.
    """
    signed = keep(sign_documents(documents))
    owners = keep(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("owner")))
    groups = connected_components(close_pairs(owners.select("fingerprint")))
    linked = keep(owners.join(groups, F.col("fingerprint") == F.col("node")).select("fingerprint", "component", "owner"))
    lowest = linked.groupBy("component").agg(F.min("owner").alias("lowest"))
    named = (owners.join(linked.select("fingerprint", "component").join(lowest, "component"), "fingerprint", "left")
             .select("fingerprint", F.coalesce("lowest", "owner").alias("component_id")))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return signed.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")
