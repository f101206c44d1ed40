"""Groups of similar items: candidates from shared bands, exact checks, connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.store import keep
from pitchside.llm.wordhash import blocks, mix

# Turns texts into bags: hash, weight and text number of every distinct element.
Bags = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]
# Finds the texts of given items: takes distinct ``node`` rows, returns ``node, text``.
Texts = Callable[[DataFrame], DataFrame]
# Bytes of text whose elements are found at once, so that the arrays stay in the processor's cache.
PART_BYTES = 1 << 17
# Clusters of up to this many items are compared pair by pair, many of them at once.
FEW = 8


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every ``a`` has one ``b`` only and no ``b`` is the ``a`` of another edge."""
    up = F.struct(F.col("a").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below"))
    down = F.struct(F.col("b").alias("node"), F.lit(0).alias("above"), F.lit(1).alias("below"))
    nodes = (edges.select(F.inline(F.array(up, down))).groupBy("node")
             .agg(F.sum("above").alias("above"), F.max("below").alias("below")))
    return nodes.filter("above + below > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each component, for every node of an edge: ``node, component``.

    Distributed union-find by alternating stars (Kiveris et al. 2014): each
    round links all neighbours of a node to their smallest, first the larger
    ones, then the smaller ones, until every node hangs on its root. Rounds
    grow with the logarithm of the longest chain. ``edges`` has two long
    columns ``a, b``.
    """
    edges = keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .filter("a <> b").distinct())
    while not _is_star_forest(edges):
        turned = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
        both = edges.select(F.inline(F.array(F.struct("a", "b"), turned)))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = both.join(lowest, "a").select(F.greatest("a", "b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = F.when(F.col("b") > F.col("low"), F.col("b")).otherwise(F.col("a"))
        edges = keep(edges.join(lowest, "a").select(moved.alias("a"), F.col("low").alias("b")).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def bags_in_parts(texts: pa.Array, bags: Bags) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bags of all texts, made from a few texts at a time: large blocks need no large temporary arrays."""
    parts = [(start, bags(texts.slice(start, stop - start))) for start, stop in blocks(texts, PART_BYTES)]
    hashes, weights, owners = zip(*((h, weight, owner + start) for start, (h, weight, owner) in parts), strict=True)
    return np.concatenate(hashes), np.concatenate(weights), np.concatenate(owners)


def similar_texts(left: pa.Array, right: pa.Array, bags: Bags, least: float) -> np.ndarray:
    """Whether the weighted Jaccard similarity of each pair of texts is at least ``least``."""
    (a, weight_a, owner_a), (b, weight_b, owner_b) = bags(left), bags(right)
    keys = [mix(x + owner.astype(np.uint64)) for x, owner in ((a, owner_a), (b, owner_b))]
    _, at_a, at_b = np.intersect1d(*keys, assume_unique=True, return_indices=True)
    common = np.bincount(owner_a[at_a], np.minimum(weight_a[at_a], weight_b[at_b]), minlength=len(left))
    total = np.bincount(owner_a, weight_a, minlength=len(left)) + np.bincount(owner_b, weight_b, minlength=len(left))
    return (common > 0) & (common >= least * (total - common) - 1e-9)


def check_pairs(pairs: DataFrame, texts: DataFrame, bags: Bags, least: float) -> DataFrame:
    """The pairs ``a, b`` whose texts are similar; ``texts`` maps ``node`` to ``text``."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in blocks(batch.column(2), PART_BYTES):
                part = batch.slice(start, stop - start)
                good = pa.array(similar_texts(part.column(2), part.column(3), bags, least))
                yield part.select(["a", "b"]).filter(good)

    joined = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
              .select("a", "b", "text_a", "text_b"))
    return joined.mapInArrow(check, "a long, b long")


def spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions from each start up to its stop, and the number of the span each belongs to."""
    sizes = stops - starts
    of = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(of)) + (starts - np.cumsum(sizes) + sizes)[of], of


def links_in_block(bags: Bags, least: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links that join different components of a block, found by exact similarity.

    Rows of side 0 meet all rows of side 1, or each other if there is no side 1.
    One end of such a link lies outside the block's largest component, so only
    those rows look for partners. A link between components that have met
    already is not repeated.

    With elements in order of how many rows have them, the first common element
    of two similar rows lies in the first fifth or so of both (``1 - least`` of
    their weight). So only rows that share such a rare element are compared.
    """
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        node, side = rows["node"].to_numpy(), rows["side"].to_numpy()
        group = np.unique(rows["component"], return_inverse=True)[1]
        grams, weight, owner = bags_in_parts(pa.array(rows["text"], pa.large_string()), bags)
        ids = np.unique(grams, return_inverse=True)[1]
        size = np.bincount(owner, weight, minlength=len(rows))
        # What only one text has is in no overlap.
        shared = np.bincount(ids)[ids] > 1 if len(ids) else np.zeros(0, bool)
        ids, weight, owner = ids[shared], weight[shared], owner[shared]
        order = np.lexsort((ids, np.bincount(ids)[ids], owner)) if len(ids) else ids
        ids, weight, owner = ids[order], weight[order], owner[order]
        begins = np.searchsorted(owner, np.arange(len(rows) + 1))
        # Weight of the elements before each one; those that no other row has come first.
        sums = np.concatenate(([0], np.cumsum(weight)))
        before = sums[:-1] - sums[begins[owner]] + (size - np.diff(sums[begins]))[owner]
        rare = before <= (1 - least) * size[owner] + 1e-9
        rare_ids, rare_rows = ids[rare], owner[rare]
        rare_begins = np.searchsorted(rare_rows, np.arange(len(rows) + 1))
        by_id = np.argsort(rare_ids, kind="stable")
        rows_with, id_begins = rare_rows[by_id], np.searchsorted(rare_ids[by_id], np.arange(ids.max(initial=0) + 2))
        two_sides = rows["low"].iloc[0] != rows["high"].iloc[0]
        own, found = np.zeros(ids.max(initial=0) + 1), []
        for a in np.flatnonzero(group != np.bincount(group).argmax()):
            open_rows = group != group[a]
            if two_sides:
                open_rows &= side != side[a]
            sharing = np.zeros(len(rows), bool)
            own_rare = rare_ids[rare_begins[a]:rare_begins[a + 1]]
            sharing[rows_with[spans(id_begins[own_rare], id_begins[own_rare + 1])[0]]] = True
            others = np.flatnonzero(open_rows & sharing & (np.minimum(size, size[a]) >= least * np.maximum(size, size[a])))
            if not len(others):
                continue
            own[ids[begins[a]:begins[a + 1]]] = weight[begins[a]:begins[a + 1]]
            places, of = spans(begins[others], begins[others + 1])
            common = np.bincount(of, np.minimum(weight[places], own[ids[places]]), minlength=len(others))
            own[ids[begins[a]:begins[a + 1]]] = 0
            near = (common > 0) & (common >= least * (size[others] + size[a] - common) - 1e-9)
            for b in others[near]:
                if group[b] != group[a]:
                    group[group == group[b]] = group[a]
                    found.append((node[a], node[b]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return find


def similar_groups(items: DataFrame, texts_of: Texts, bags: Bags, least: float, block: int = 500,
                   block_bytes: int = 2 << 20) -> DataFrame:
    """Components of similar items: ``node, component`` for items with a partner.

    ``items`` has distinct items ``node`` with an array ``bands`` of keys; items
    with an equal key in the same band are candidates. First every item meets
    the smallest item of each of its keys, so a group of copies costs one check
    per copy instead of one per pair. Candidates that still lie in different
    components are gathered and compared exactly: small clusters pair by pair,
    others in blocks of bounded size that return only links between components.
    Only texts of candidates are fetched, once.
    """
    members = (items.select("node", F.posexplode("bands").alias("band", "value"))
               .select("node", F.xxhash64("band", "value").alias("key")))
    # In order of nodes, the first row of a key is its hub; one pass over the key, one shuffle.
    so_far = Window.partitionBy("key").orderBy("node").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shared = keep(members.withColumn("hub", F.first("node").over(so_far)).filter("node <> hub"))
    first = shared.select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    texts = keep(texts_of(shared.select(F.explode(F.array("node", "hub")).alias("node")).distinct()))
    links = keep(check_pairs(first, texts, bags, least))
    groups = keep(connected_components(links))

    placed = shared.join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    split = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.min("node").alias("lead")).filter("low <> high").select("key", "lead"))
    rest = keep(placed.join(split, "key").select("node", "component", "lead").distinct())
    if rest.isEmpty():
        return groups
    # Keys with common items form one cluster, so a text is sent to its cluster's blocks only.
    clusters = connected_components(rest.select(F.col("node").alias("a"), F.col("lead").alias("b")))
    rest = keep(rest.select("node", "component").distinct()
                .join(clusters.withColumnRenamed("component", "cluster"), "node").join(texts, "node"))
    counts = rest.groupBy("cluster").agg(F.count("*").alias("rows"), F.ceil(F.greatest(
        F.count("*") / block, F.sum(F.octet_length("text")) / block_bytes)).cast("int").alias("parts"))
    sized = rest.select("node", "component", "cluster").join(counts, "cluster")
    few = sized.filter(F.col("rows") <= FEW).select("cluster", F.col("node").alias("a"), F.col("component").alias("of_a"))
    pairs = (few.join(few.select("cluster", F.col("a").alias("b"), F.col("of_a").alias("of_b")), "cluster")
             .filter("a < b and of_a <> of_b").select("a", "b"))
    near = check_pairs(pairs, rest, bags, least)
    many = (sized.filter(F.col("rows") > FEW).withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("node", "component", "cluster", F.least("own", "other").alias("low"),
                    F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).cast("int").alias("side")))
    # Blocks are short on bytes but long on work: a fixed number of tasks keeps them from being merged into one.
    tasks = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    linked = (many.join(rest.select("node", "text"), "node").repartition(tasks, "cluster", "low", "high")
              .groupBy("cluster", "low", "high").applyInPandas(links_in_block(bags, least), "a long, b long"))
    return connected_components(links.union(keep(near.union(linked))))
