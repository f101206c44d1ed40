"""Per-cell probabilities: outcome distribution, bounds for draws, survival.

Input is the k x k cell table (``bat_cluster, bowl_cluster`` + counters);
all outputs are at most 8 k^2 rows and computed with array expressions, so
no window or shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions import probability as P
from pitchside.operators.matchups import CELL_KEY


def with_cell_arrays(cells: DataFrame) -> DataFrame:
    """Add ``p`` (8 outcome probabilities) and ``cdf`` (their prefix sums)."""
    return (cells.withColumn("p", P.outcome_probabilities())
            .withColumn("cdf", P.running_sum(F.col("p"))))


def outcome_table(cells: DataFrame, with_p: bool = True, with_cdf: bool = True) -> DataFrame:
    """One row per cell and run outcome 0..7: ``p`` and/or ``cdf``."""
    arrays = with_cell_arrays(cells)
    exploded = arrays.select(*CELL_KEY, F.posexplode(F.arrays_zip("p", "cdf")).alias("outcome", "z"))
    cols = [*CELL_KEY, F.col("outcome").cast("int").alias("outcome")]
    if with_p:
        cols.append(F.col("z.p").alias("p"))
    if with_cdf:
        cols.append(F.col("z.cdf").alias("cdf"))
    return exploded.select(*cols)


def cell_survival(cells: DataFrame) -> DataFrame:
    """Per-ball survival of every cell."""
    return cells.select(*CELL_KEY, P.survival(F.col("dismissals"), F.col("balls")).alias("survival"))


def cell_summary(cells: DataFrame, never: Column | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Expected runs per ball, survival and the expected out ball of every cell, for each value of ``by``."""
    s = P.survival(F.col("dismissals"), F.col("balls"))
    return cells.select(
        *by, *CELL_KEY,
        P.expected_runs(P.outcome_probabilities()).alias("expected_runs"),
        s.alias("survival"),
    ).withColumn("out_ball", P.out_ball(F.col("survival"), never))
