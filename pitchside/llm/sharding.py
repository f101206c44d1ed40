"""Balanced shards: longest-processing-time scheduling of groups that stay together."""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.store import keep, number_rows

ROW_OVERHEAD = 16


def least_loaded(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Give each item, largest first, to the shard with the least load so far.

    Ties go to the smaller item and the smaller shard number.
    """
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes.items(), key=lambda pair: (-pair[1], pair[0])):
        load, shard = heapq.heappop(heap)
        placed[item] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def balanced_shards(df: DataFrame, group: str, size: str, shards: int = 40,
                    bundles: int = 65_536) -> DataFrame:
    """Add ``shard``: groups stay whole and the sums of ``size`` are near equal.

    Rows with equal ``group`` values (nulls are one group) share a shard. A
    heap hands the groups out, largest first. Each group with more than one
    ``bundles``-th of the whole size, at most so many, is an item of its own.
    The others are bundled by a hash of their value into at most ``bundles``
    items, too small next to a shard to matter. Only these sums reach the
    driver, however many groups there are. An empty table stays empty.
    """
    total = df.agg(F.sum(size)).first()[0] or 0
    groups = keep(df.groupBy(F.col(group).alias("_group")).agg(F.sum(size).alias("_size"))
                  .filter(F.col("_size") * bundles > total))
    large = groups.withColumn("_large", F.lit(bundles) + F.row_number().over(Window.orderBy(F.desc("_size"), "_group")))
    bundle = F.coalesce("_large", F.pmod(F.xxhash64(group), F.lit(bundles)).cast("int"))
    items = (df.join(F.broadcast(large), F.col(group).eqNullSafe(F.col("_group")), "left")
             .withColumn("_item", bundle).drop("_group", "_size", "_large"))
    sums = items.groupBy("_item").agg(F.sum(size).alias("total")).collect()
    placed = least_loaded({row["_item"]: row["total"] or 0 for row in sums}, shards)
    frame = pd.DataFrame({"_i": pd.Series(list(placed.keys()), dtype="int32"),
                          "shard": pd.Series(list(placed.values()), dtype="int32")})
    table = df.sparkSession.createDataFrame(frame, "_i int, shard int")
    # Both tables have at most 2 * `bundles` short rows.
    return items.drop("shard").join(F.broadcast(table), F.col("_item") == F.col("_i")).drop("_item", "_i")


def shard_documents(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Place whole documents into shards of near equal bytes, equal texts together.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. A
    document's size is its UTF-8 bytes plus 16; a null text counts as empty.
    Slots number each shard's rows from 0 without gaps. Repeated rows each
    keep a slot; null ids are placed like any other row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = keep(documents.select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_text")))
    placed = balanced_shards(rows, "_text", "size", shards)
    numbered = number_rows(placed, ["shard"], ["doc_id", "text_crc32", "size"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                           F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
