"""Reliable intermediate results and gapless numbering for large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.session import checkpoint_root


def keep(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    Lost executors cost no recomputation beyond this point. Spark removes the
    files when nothing refers to them, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set. The shuffle
    files behind ``df`` go as soon as it is written.
    """
    checkpoint_root(df.sparkSession)
    conf, clean = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(clean, "false")
    conf.set(clean, "true")
    try:
        # A new query takes up the setting.
        return df.select("*").checkpoint()
    finally:
        conf.set(clean, before)


BROADCAST_ROWS = 1 << 20
BITMAP_BITS = 1 << 15


def beside(kept: DataFrame) -> DataFrame:
    """A kept table to join with a much larger one: sent to every task only if it has few rows.

    Then the larger table need not be shuffled. With more than
    ``BROADCAST_ROWS`` rows both sides are shuffled, as in any join.
    """
    return F.broadcast(kept) if kept.count() <= BROADCAST_ROWS else kept


def mark_likely(df: DataFrame, value: Column, kept: DataFrame, column: str) -> DataFrame:
    """Add ``likely``: false only where ``value`` is surely not in ``column`` of ``kept``.

    Both are 64-bit hashes. Every row of ``kept`` sets one of 16 bits a row, so
    about one in 16 other values is marked too. The bits are sent to every task:
    a join that follows shuffles only the marked rows of a large table.
    """
    slots = (kept.count() * 16 // BITMAP_BITS + 1) * BITMAP_BITS
    slot = F.pmod(F.col(column), F.lit(slots))
    bits = (kept.groupBy(F.floor(slot / BITMAP_BITS).alias("_block"))
            .agg(F.bitmap_construct_agg(slot % BITMAP_BITS).alias("_bits")))
    own = F.pmod(value, F.lit(slots))
    place = (own % BITMAP_BITS).cast("int")
    byte = F.conv(F.hex(F.substr("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (df.join(F.broadcast(bits), F.floor(own / BITMAP_BITS) == F.col("_block"), "left")
            .withColumn("likely", F.coalesce(F.getbit(byte, place % 8) == 1, F.lit(False))).drop("_block", "_bits"))


def number_rows(df: DataFrame, groups: list[str], order: list[str], name: str,
                rows_per_slice: int = 500_000) -> DataFrame:
    """Number the rows of each group from 0 without gaps, as column ``name``.

    A group of any size is cut into slices by a hash of the ``order`` columns.
    Each slice is numbered on its own and shifted by the sizes of the slices
    before it, so no task ever holds a whole large group. ``df`` is read
    twice: pass a kept table.
    """
    total = df.count()
    slices = max(1, total // rows_per_slice + 1)
    cut: Column = F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int")
    keys = [*groups, "_slice"]
    sliced = df.withColumn("_slice", cut)
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (sliced.groupBy(*keys).agg(F.count("*").alias("_rows"))
              .withColumn("_shift", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
              .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_shift"))
    within = Window.partitionBy(*keys).orderBy(*order)
    match = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    numbered = sliced.withColumn("_in_slice", F.row_number().over(within))
    joined = numbered.join(shifts, match, "inner")
    return (joined.withColumn(name, F.col("_shift") + F.col("_in_slice") - 1)
            .drop("_slice", "_in_slice", "_shift", *[f"_k{i}" for i in range(len(keys))]))
