"""The packed text form of a matrix: one row per batter cluster.

``value`` holds, for bowler clusters in ascending order, the eleven counters
of the cell joined by ``:``, each cell followed by ``;``. Example for two
bowler clusters: ``1:0:0:0:0:0:0:0:0:0:1;0:0:0:0:0:0:0:0:0:0:0;``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.schemas import COUNTERS


def pack_matrix(cells: DataFrame) -> DataFrame:
    """``row_key, value`` per batter cluster from long-form cells.

    Each group holds one cell per bowler cluster, so the collected list is
    bounded by the cluster count.
    """
    cell_text = F.concat(F.concat_ws(":", *[F.col(c).cast("string") for c in COUNTERS]), F.lit(";"))
    grouped = cells.groupBy("bat_cluster").agg(
        F.array_sort(F.collect_list(F.struct("bowl_cluster", cell_text.alias("text")))).alias("cells"))
    return grouped.select(
        F.col("bat_cluster").cast("string").alias("row_key"),
        F.array_join(F.transform("cells", lambda c: c["text"]), "").alias("value"))


def unpack_matrix(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split packed rows back into typed cells.

    One empty piece at the very end is dropped (so a row missing its final
    ``;`` still yields its last cell); piece j is bowler cluster j. A cell is
    valid with exactly eleven non-negative decimal integers. Returns
    ``(cells, rejected)``; ``rejected`` lists each invalid piece with a reason.
    """
    pieces = F.split(F.col("value"), ";", -1)
    pieces = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)) \
        .otherwise(pieces)
    exploded = exports.select("export_id", "row_key",
                              F.posexplode(pieces).alias("bowl_cluster", "piece"))
    parts = F.split(F.col("piece"), ":", -1)
    digits = F.forall(parts, lambda x: x.rlike("^[0-9]+$") & x.try_cast("bigint").isNotNull())
    checked = exploded.withColumn("parts", parts).withColumn(
        "ok", (F.size("parts") == len(COUNTERS)) & digits)
    cells = checked.where("ok").select(
        "export_id", F.col("row_key").try_cast("int").alias("bat_cluster"),
        F.col("bowl_cluster").cast("int"),
        *[F.get("parts", i).cast("bigint").alias(c) for i, c in enumerate(COUNTERS)])
    reason = F.when(F.size("parts") != len(COUNTERS),
                    F.concat(F.size("parts").cast("string"), F.lit(" counters, expected 11"))) \
        .otherwise(F.lit("counter is not a non-negative integer"))
    rejected = checked.where(~F.col("ok")).select(
        "export_id", "row_key", F.col("bowl_cluster").cast("int"), "piece", reason.alias("reason"))
    return cells, rejected
