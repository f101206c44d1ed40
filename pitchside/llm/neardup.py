"""Near-duplicate documents by BagMinHash signatures of their word windows.

A document is a bag: every window of five words weighs as often as it occurs.
BagMinHash (Ertl 2018) gives signatures whose components agree with the
probability of the weighted Jaccard similarity. Each element runs Poisson
processes over its discretised weight: one for each doubling of the weight,
whose points are halved down to a single unit. Only the earliest points matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.linking import similar_groups
from pitchside.llm.store import keep
from pitchside.llm.wordhash import TextBlock, blocks, mix, windows

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5


def word_bags(texts: pa.Array, width: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word windows of each text: hash, how often, and the text's number.

    A text of one to four words has one window of all its words.
    """
    block = TextBlock(texts)
    words, owner = block.words()
    sizes = np.bincount(owner, minlength=block.size)
    parts = []
    for count in range(1, width + 1):
        chosen = sizes[owner] >= width if count == width else sizes[owner] == count
        own = owner[chosen]
        grams, at = windows(words[chosen], own, count)
        parts.append((grams, own[at]))
    grams, owner = (np.concatenate(part) for part in zip(*parts, strict=True))
    _, first, weight = np.unique(mix(grams + owner.astype(np.uint64)), return_index=True, return_counts=True)
    return grams[first], weight, owner[first]


def _uniform(seed: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from 64-bit seeds."""
    return ((seed >> np.uint64(11)).astype(np.float64) + 1) * 2.0 ** -53


def bag_signatures(grams: np.ndarray, weight: np.ndarray, owner: np.ndarray, texts: int,
                   size: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``size`` components per text; texts without windows give zeros.

    A process over the weight range (2**(j-1), 2**j] has that range's width as
    its rate. A point counts if the unit it falls on lies within the element's
    weight. Points are drawn up to a time by which nearly every component has
    one; texts that lack some are drawn again with twice the time.
    """
    earliest = np.full(texts * size, np.inf)
    signature = np.zeros(texts * size, np.uint64)
    total = np.bincount(owner, weight, minlength=texts)
    limit = size * (np.log(size) + 3) / np.maximum(total, 1)
    todo = total > 0
    while todo.any():
        active = np.flatnonzero(todo[owner])
        ranges = np.ceil(np.log2(np.maximum(weight[active], 1))).astype(np.int64) + 1
        item = np.repeat(active, ranges)
        level = np.arange(len(item)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
        low = np.where(level > 0, 2.0 ** (level - 1), 0)
        rate = np.maximum(low, 1)
        state = mix(grams[item] + level.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        time = np.zeros(len(item))
        while len(item):
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(_uniform(state)) / rate
            on = time <= limit[owner[item]]
            item, low, rate, state, time = item[on], low[on], rate[on], state[on], time[on]
            place = mix(state ^ np.uint64(0xA0761D6478BD642F))
            unit = low + np.floor(_uniform(place) * rate * (1 - 1e-12))
            hit = unit < weight[item]
            slot = owner[item[hit]] * size + (mix(place[hit]) % np.uint64(size)).astype(np.int64)
            np.minimum.at(earliest, slot, time[hit])
            won = earliest[slot] == time[hit]
            signature[slot[won]] = state[hit][won]
        todo &= np.isinf(earliest.reshape(texts, size)).any(1)
        limit *= 2
    return signature.reshape(texts, size)


def document_bands(documents: DataFrame) -> DataFrame:
    """Band keys of every text with a word; equal texts share ``node``."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in blocks(batch.column(2)):
                part = batch.slice(start, stop - start)
                rows = bag_signatures(*word_bags(part.column(2)), len(part)).reshape(len(part), BANDS, ROWS)
                keys = np.zeros((len(part), BANDS), np.uint64)
                for row in range(ROWS):
                    keys = mix(keys + rows[:, :, row])
                some = np.flatnonzero(rows.any((1, 2)))
                bands = pa.FixedSizeListArray.from_arrays(pa.array(keys[some].view(np.int64).ravel()), BANDS)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i).take(pa.array(some)) for i in (0, 1)), bands.cast(pa.list_(pa.int64()))],
                    ["doc_id", "node", "bands"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", F.xxhash64("text").alias("node"), "text")
            .mapInArrow(sign, f"doc_id {id_type}, node long, bands array<long>"))


def text_groups(documents: DataFrame) -> DataFrame:
    """The group of similar texts of every distinct text with a word: ``node, owner, group``.

    ``node`` is the text's hash and ``owner`` the smallest id of its rows, null
    if none has one.
    """
    signed = keep(document_bands(documents))
    nodes = signed.groupBy("node").agg(F.first("bands").alias("bands"), F.min("doc_id").alias("owner"))
    named = keep(nodes)

    def texts_of(wanted: DataFrame) -> DataFrame:
        one_copy = named.join(wanted, "node").select(F.col("node").alias("wanted"), "owner")
        match = [F.col("node") == F.col("wanted"), F.col("doc_id").eqNullSafe(F.col("owner"))]
        return (documents.select(F.xxhash64("text").alias("node"), "doc_id", "text")
                .join(one_copy, match).select("node", "text").dropDuplicates(["node"]))

    groups = similar_groups(named.select("node", "bands"), texts_of, word_bags, SIMILARITY)
    return named.join(groups, "node", "left").select("node", "owner", F.coalesce("component", "node").alias("group"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Assign every document to its class of near duplicates: ``doc_id, class_id, copies``.

    Two texts are linked when the weighted Jaccard similarity of their bags of
    five-word windows is 0.8 or more; classes are the connected components.
    ``class_id`` is the smallest id in the class, ``copies`` its number of
    rows. Null texts and texts without a word are each alone. Repeated rows
    share a class.
    """
    placed = text_groups(documents)
    classes = placed.groupBy("group").agg(F.min("owner").alias("class_id"))
    of_node = keep(placed.join(classes, "group").select("node", "class_id"))
    rows = keep(documents.select("doc_id", F.xxhash64("text").alias("node"))
                .join(of_node, "node", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))
    sizes = rows.groupBy(F.col("class_id").alias("class")).agg(F.count("*").alias("copies"))
    return rows.join(sizes, F.col("class_id").eqNullSafe(F.col("class"))).drop("class")


def one_of_each_class(documents: DataFrame) -> DataFrame:
    """Keep exactly one row of every class of near duplicates.

    It is the row with the smallest ``doc_id``, then the smallest text hash,
    then the smallest other columns; a row without an id stays only if its
    class has no id at all. Different texts under one id are told apart. Null
    texts and texts without a word go only if id and text are repeated.
    """
    placed = keep(text_groups(documents))
    best = F.min(F.struct(F.col("owner").isNull().alias("unnamed"), "owner", "node")).alias("best")
    stays = placed.groupBy("group").agg(best).select("best.node", F.lit(True).alias("stays"))
    texts = placed.join(stays, "node", "left").select("node", "owner", F.coalesce("stays", F.lit(False)).alias("stays"))
    # Texts without a word have no group.
    chosen = F.col("stays").isNull() | (F.col("stays") & F.col("id").eqNullSafe(F.col("owner")))
    ids = keep(documents.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("node")).groupBy("id", "node")
               .agg(F.count("*").alias("times")).join(texts, "node", "left").filter(chosen).select("id", "node", "times"))
    match = [F.col("doc_id").eqNullSafe(F.col("id")), F.xxhash64("text") == F.col("node")]
    single = documents.join(ids.filter("times = 1"), match, "left_semi")
    repeated = ids.filter("times > 1")
    if repeated.isEmpty():
        return single
    one = F.min(F.struct(*documents.columns)).alias("row")
    return single.union(documents.join(repeated, match).groupBy("id", "node").agg(one).select("row.*"))
