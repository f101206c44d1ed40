"""Per-ball use of the pooled cells: repeatable outcome draws and survival curves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions import probability as P
from pitchside.operators.cells import with_cell_arrays
from pitchside.operators.deliveries import spread, tasks_for
from pitchside.operators.matchups import CELL_KEY

HALF = 0.5


def labelled_balls(balls: DataFrame, labels: DataFrame, feed: DataFrame) -> DataFrame:
    """Balls with a known bowler whose batter and bowler both have a current label.

    ``feed`` is the table that the latest ``balls`` come from. A match has few
    players, so their labels are gathered into one row per match, which joins
    the balls where these lie. No ball is shuffled by player, and a long
    career costs a task one row per match.
    """
    tasks = tasks_for(feed)
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(player).alias("player"))
                      for role, player in (("batting", "batter"), ("bowling", "bowler"))])
    players = feed.select("match_id", F.inline(roles)).distinct()
    known = spread(players, tasks, "role", "player").join(labels, ["role", "player"])

    def by_player(role: str) -> Column:
        entry = F.when(F.col("role") == role, F.struct("player", "cluster_number"))
        return F.map_from_entries(F.collect_list(entry))

    of_match = (spread(known, tasks, "match_id").groupBy("match_id")
                .agg(by_player("batting").alias("batters"), by_player("bowling").alias("bowlers")))
    return (balls.where(F.col("bowler").isNotNull()).join(of_match, "match_id")
            .withColumns({"bat_cluster": F.col("batters")[F.col("batter")], "bowl_cluster": F.col("bowlers")[F.col("bowler")]})
            .where("bat_cluster is not null and bowl_cluster is not null").drop("batters", "bowlers"))


def sample_outcomes(balls: DataFrame, labels: DataFrame, cells: DataFrame, feed: DataFrame, seed: int = 42) -> DataFrame:
    """A repeatable run outcome for every labelled ball from its cell's cumulative bounds.

    The uniform number comes from a hash of the seed and the ball key, so the
    result does not depend on partitioning or retries. The cell table has at
    most k x k rows and is broadcast.
    """
    cdf = with_cell_arrays(cells).select(*CELL_KEY, "cdf")
    drawn = (labelled_balls(balls, labels, feed).join(F.broadcast(cdf), CELL_KEY)
             .withColumn("u", P.uniform_draw(seed, F.col("match_id"), F.col("innings"), F.col("seq"))))
    return drawn.select("match_id", "innings", "seq", "u",
                        P.pick_outcome(F.col("u"), F.col("cdf")).alias("outcome"))


def survival_curve(balls: DataFrame, labels: DataFrame, cells: DataFrame, feed: DataFrame) -> DataFrame:
    """Running product of cell survival per batter over all their balls.

    Balls are ordered by ``(match_id, innings, seq)``. ``first_below`` marks
    the first ball where the product is strictly below one half.

    A prolific batter may own a large share of all balls, so the product is
    a two-level prefix scan instead of one window over the batter: running
    products within each (batter, match), then a running product of whole
    match products per batter (one row per match, far fewer rows), joined
    back. No task holds more than one batter-match of balls, plus one row per
    match for the second level. Balls are dealt by batter and match before any
    product is taken: both levels and the join then use the same shuffle, and
    it moves a ball's survival, which has few values and packs well.
    """
    s = P.survival(F.col("dismissals"), F.col("balls"))
    per_ball = (labelled_balls(balls, labels, feed)
                .join(F.broadcast(cells.select(*CELL_KEY, s.alias("s"))), CELL_KEY)
                .select("batter", "match_id", "innings", "seq", "s"))
    tasks = tasks_for(feed)
    in_match = Window.partitionBy("batter", "match_id").orderBy("innings", "seq")
    whole_match = in_match.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = (spread(per_ball.repartition("batter", "match_id"), tasks, "batter", "match_id")
             .withColumn("local", F.product("s").over(
                 in_match.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("local_prev", F.coalesce(F.product("s").over(
                 in_match.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0)))
             .withColumn("total", F.product("s").over(whole_match)))
    match_totals = local.groupBy("batter", "match_id").agg(F.first("total").alias("total"))
    earlier_matches = Window.partitionBy("batter").orderBy("match_id").rowsBetween(
        Window.unboundedPreceding, -1)
    before = spread(match_totals, tasks, "batter").select(
        "batter", "match_id",
        F.coalesce(F.product("total").over(earlier_matches), F.lit(1.0)).alias("before"))
    joined = local.join(before, ["batter", "match_id"])
    survival = F.col("before") * F.col("local")
    previous = F.col("before") * F.col("local_prev")
    return joined.select(
        "batter", "match_id", "innings", "seq", survival.alias("survival"),
        ((survival < HALF) & (previous >= HALF)).alias("first_below"))
