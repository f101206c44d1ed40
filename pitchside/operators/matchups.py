"""Head-to-head counters pooled into cluster-against-cluster cells.

Two players who never met still get an outcome distribution: the cell of
their two clusters, summed over every labelled encounter of those clusters.
Everything is a join or an aggregate; the cell table has at most k x k rows,
so it is the only side these jobs broadcast explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.operators.labels import role_labels
from pitchside.schemas import COUNTERS

CELL_KEY = ["bat_cluster", "bowl_cluster"]


def flatten_pair_counts(history: DataFrame) -> DataFrame:
    """One row per encounter of the nested history: ``batter, pos, bowler, counts``.

    Exact repeated history rows count once; null opponent lists give no rows;
    ``pos`` is the 1-based position in the opponents list.
    """
    return (history.distinct()
            .select("batter", F.posexplode("opponents").alias("pos0", "opp"))
            .select("batter", (F.col("pos0") + 1).cast("int").alias("pos"),
                    F.col("opp.bowler").alias("bowler"), F.col("opp.counts").alias("counts")))


def counters_from_list(counts: str = "counts") -> list:
    """The eleven named counters taken from the first eleven slots of a list."""
    return [F.get(F.col(counts), i).alias(name) for i, name in enumerate(COUNTERS)]


def attach_clusters(encounters: DataFrame, labels: DataFrame,
                    batter: str = "batter", bowler: str = "bowler") -> DataFrame:
    """Give each encounter its batter's and bowler's current cluster (inner joins).

    Labels grow with the number of players, so the join strategy is left to
    the optimizer and adaptive execution, which broadcast only a side whose
    measured size is under the threshold.
    """
    bat = role_labels(labels, "batting", batter, "bat_cluster")
    bowl = role_labels(labels, "bowling", bowler, "bowl_cluster")
    return encounters.join(bat, batter).join(bowl, bowler)


def sum_counters(df: DataFrame, keys: list[str]) -> DataFrame:
    """Element-wise sum of the eleven counters per key (partial + final aggregate)."""
    return df.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTERS])


def matchup_matrix(labelled_encounters: DataFrame, min_slots: int = 11) -> DataFrame:
    """Sum the counter lists of labelled encounters per cluster pair.

    Lists shorter than eleven slots are skipped; slots past eleven ignored.
    Only observed cluster pairs get a row.
    """
    usable = (labelled_encounters.where(F.size("counts") >= min_slots)
              .select(*CELL_KEY, *counters_from_list()))
    return sum_counters(usable, CELL_KEY)


def cell_grid(spark: SparkSession, k: int) -> DataFrame:
    """All k x k ``(bat_cluster, bowl_cluster)`` pairs, built from a sequence."""
    return (spark.range(1)
            .select(F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("bat_cluster"))
            .select("bat_cluster",
                    F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("bowl_cluster")))


def dense_matchup_grid(spark: SparkSession, matrix: DataFrame, k: int = 8) -> DataFrame:
    """Every one of the k x k cells, with zero counters where none was observed.

    Cells outside 0..k-1 are dropped. Both sides hold at most k x k rows.
    """
    grid = cell_grid(spark, k)
    return (grid.join(F.broadcast(matrix), CELL_KEY, "left")
            .select(*CELL_KEY, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                 for c in COUNTERS])
            .select(F.col("bat_cluster").cast("int"), F.col("bowl_cluster").cast("int"),
                    *COUNTERS))


def pooled_cells(spark: SparkSession, history: DataFrame, labels: DataFrame,
                 k: int = 8) -> DataFrame:
    """The k x k matrix from nested history and current labels 0..k-1."""
    encounters = attach_clusters(flatten_pair_counts(history), labels)
    return dense_matchup_grid(spark, matchup_matrix(encounters), k)


def cells_before_seasons(pairs: DataFrame, labels: DataFrame, seasons: DataFrame, k: int = 8) -> DataFrame:
    """For every season the k x k cells of all encounters in seasons before it: ``season``, cell, counters.

    ``pairs`` has counters per season, batter and bowler. They are pooled once
    per season; running totals over the seasons, k x k rows each, give the rest.
    """
    own = sum_counters(attach_clusters(pairs, labels), ["season", *CELL_KEY])
    side = F.sequence(F.lit(0), F.lit(k - 1))
    grid = (seasons.select("season").distinct().select("season", F.explode(side).alias("bat_cluster"))
            .select("season", "bat_cluster", F.explode(side).alias("bowl_cluster")))
    earlier = Window.partitionBy(*CELL_KEY).orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    return (grid.join(own, ["season", *CELL_KEY], "left")
            .select("season", *CELL_KEY, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in COUNTERS]))


def left_out_encounters(history: DataFrame, labels: DataFrame, min_slots: int = 11) -> DataFrame:
    """Encounters the matrix does not count, with the reason."""
    enc = flatten_pair_counts(history)
    bat = role_labels(labels, "batting", "batter", "bat_cluster")
    bowl = role_labels(labels, "bowling", "bowler", "bowl_cluster")
    joined = enc.join(bat, "batter", "left").join(bowl, "bowler", "left")
    reason = (F.when(F.col("bat_cluster").isNull(), F.lit("batter has no label"))
              .when(F.col("bowl_cluster").isNull(), F.lit("bowler has no label"))
              .when(F.coalesce(F.size("counts"), F.lit(0)) < min_slots,
                    F.lit("fewer than 11 counters")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("batter", "pos", "bowler", "counts", "reason"))


def unmatched_players(history: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct ``(player, role)`` named in history without a usable current label."""
    h = history.distinct()
    batters = h.select(F.col("batter").alias("player"), F.lit("batting").alias("role"))
    bowlers = h.select(F.explode("opponents.bowler").alias("player"),
                       F.lit("bowling").alias("role"))
    named = batters.unionByName(bowlers).where(F.col("player").isNotNull()).distinct()
    return named.join(labels.select("player", "role"), ["player", "role"], "left_anti")


def pair_counts(balls: DataFrame, batter: str = "batter", bowler: str = "bowler",
                by: Sequence[str] = ()) -> DataFrame:
    """Eleven counters per ``(batter, bowler)``, and per ``by``, from one row per ball.

    r0 counts dot balls without a dismissal; r1..r7 balls with that many runs.
    The hot-bowler case is absorbed by the partial aggregate before the shuffle.
    """
    runs, wicket = F.col("runs"), F.col("wicket")
    slots = [F.count_if((runs == 0) & (wicket == 0)).alias("r0")]
    slots += [F.count_if(runs == i).alias(f"r{i}") for i in range(1, 8)]
    return (balls.where(F.col(bowler).isNotNull())
            .groupBy(*by, batter, bowler)
            .agg(*slots, F.sum(wicket).cast("bigint").alias("dismissals"),
                 F.sum(runs).cast("bigint").alias("runs"),
                 F.count(F.lit(1)).alias("balls")))


def distinct_pairs(deliveries: DataFrame) -> DataFrame:
    """Distinct ``(batter, bowler)`` with a known bowler, over all feed rows."""
    return (deliveries.where(F.col("bowler").isNotNull())
            .select("batter", "bowler").distinct())


def matchup_backoff(pairs: DataFrame, labels: DataFrame, cells: DataFrame) -> DataFrame:
    """Each labelled pair with its cluster cell's counters (never its own history)."""
    labelled = attach_clusters(pairs, labels)
    return (labelled.join(F.broadcast(cells), CELL_KEY)
            .select("batter", "bowler", *CELL_KEY, *COUNTERS))


def meeting_cells(pairs: DataFrame, labels: DataFrame, cells: DataFrame) -> DataFrame:
    """Cells of the cluster pairs that actually meet in the given pairs."""
    met = attach_clusters(pairs, labels).select(*CELL_KEY).distinct()
    return met.join(F.broadcast(cells), CELL_KEY).select(*CELL_KEY, *COUNTERS)


def cell_support(spark: SparkSession, history: DataFrame, labels: DataFrame, k: int = 8) -> DataFrame:
    """How much history stands behind each of the k x k cells.

    Per cell: counted encounters, distinct batter-bowler pairs among them and
    their balls; zeros for cells no encounter reached. Thin cells make weak
    fallbacks for pairs that never met.
    """
    counted = (attach_clusters(flatten_pair_counts(history), labels)
               .where(F.size("counts") >= len(COUNTERS)))
    support = counted.groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_distinct("batter", "bowler").alias("pairs"),
        F.sum(F.get(F.col("counts"), COUNTERS.index("balls"))).cast("bigint").alias("balls"))
    return (cell_grid(spark, k).join(F.broadcast(support), CELL_KEY, "left")
            .select(F.col("bat_cluster").cast("int"), F.col("bowl_cluster").cast("int"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("encounters", "pairs", "balls")]))
