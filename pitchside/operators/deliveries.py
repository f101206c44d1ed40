"""Ball-by-ball feed: latest version of each ball, numbering, cutoffs and scorecards.

Plan shape. The feed is first reduced to one row per ball key with an
aggregate whose partial (map-side) step collapses re-sent copies before the
shuffle, so a match flooded with repeats cannot skew a task. Everything that
looks along an innings or a match then runs on data hash-partitioned by
``match_id`` once: windows over ``(match_id, innings)`` and over ``match_id``
and aggregates keyed by ``(match_id, ...)`` all reuse that one partitioning.
A match holds at most two innings of a bounded number of balls, so no
partition holds an unbounded group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BALL_KEY = ["match_id", "innings", "seq"]
INNINGS_KEY = ["match_id", "innings"]
MAX_WICKETS = 10
BALLS_PER_OVER = 6
# Sorting this many balls takes a task about 150 MB.
BALLS_PER_TASK = 500_000


def innings_order():
    """Balls of one innings in seq order."""
    return Window.partitionBy(*INNINGS_KEY).orderBy("seq")


def through_this_ball():
    """Frame from the first ball of the innings through this one."""
    return innings_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before_this_ball():
    """Frame of the balls before this one in the innings (empty on the first)."""
    return innings_order().rowsBetween(Window.unboundedPreceding, -1)


def tasks_for(feed: DataFrame) -> int:
    """How many tasks share the feed's balls; counting a table of files reads no column."""
    return feed.count() // BALLS_PER_TASK + 1


def spread(balls: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Partition by ``keys`` over ``tasks`` tasks if the session's partitions would get too large.

    Otherwise the rows stay where they are and Spark shuffles them as needed.
    """
    usual = int(balls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return balls.repartition(tasks, *keys) if tasks > usual else balls


def latest_balls(deliveries: DataFrame, columns: list[str] | None = None, tasks: int | None = None) -> DataFrame:
    """One row per ``(match_id, innings, seq)``: the version with the latest ``recorded_at``.

    Rows equal in key and ``recorded_at`` are copies, so taking the maximum
    of ``(recorded_at, columns...)`` is deterministic. ``columns`` limits the
    carried columns (all by default), so the shuffle moves only what the
    caller needs. The feed is partitioned by match first: windows and
    aggregates per innings or match that follow need no further shuffle. The
    number of partitions grows with the feed, so that of a task does not;
    ``tasks`` sets it instead.
    """
    if columns is None:
        columns = [c for c in deliveries.columns if c not in BALL_KEY and c != "recorded_at"]
    columns = [c for c in columns if c not in BALL_KEY and c != "recorded_at"]
    feed = deliveries.select(*BALL_KEY, "recorded_at", *columns)
    by_match = (feed.repartition(tasks, "match_id") if tasks
                else spread(feed.repartition("match_id"), tasks_for(deliveries), "match_id"))
    latest = by_match.groupBy(*BALL_KEY).agg(F.max(F.struct("recorded_at", *columns)).alias("v"))
    return latest.select(*BALL_KEY, "v.recorded_at", *[F.col("v." + c).alias(c) for c in columns])


def running(col: str, frame=None) -> Column:
    """Sum of ``col`` over the frame (through this ball by default), 0 when empty."""
    frame = through_this_ball() if frame is None else frame
    return F.coalesce(F.sum(col).over(frame), F.lit(0)).cast("bigint")


def number_deliveries(balls: DataFrame) -> DataFrame:
    """Add ``n`` (position by seq), ``over_no`` and ``ball_no``; a wicket uses a ball."""
    n = F.row_number().over(innings_order())
    return (balls.withColumn("n", n)
            .withColumn("over_no", (F.floor((F.col("n") - 1) / BALLS_PER_OVER) + 1).cast("int"))
            .withColumn("ball_no", ((F.col("n") - 1) % BALLS_PER_OVER + 1).cast("int")))


def innings_cutoff(balls: DataFrame, max_balls: int = 120) -> DataFrame:
    """Keep balls while fewer than ten wickets fell before them and within ``max_balls``."""
    return (balls.withColumn("_n", F.row_number().over(innings_order()))
            .withColumn("_wkts_before", running("wicket", before_this_ball()))
            .where((F.col("_n") <= max_balls) & (F.col("_wkts_before") < MAX_WICKETS))
            .drop("_n", "_wkts_before"))


def chase_cutoff(balls: DataFrame, max_balls: int = 120) -> DataFrame:
    """Innings cutoff, then innings 2 ends on the ball that passes innings 1's total.

    The target is a window sum over the match, so innings 1 and 2 of a match
    never need a join.
    """
    cut = innings_cutoff(balls, max_balls)
    target = F.coalesce(F.sum(F.when(F.col("innings") == 1, F.col("runs"))).over(Window.partitionBy("match_id")), F.lit(0))
    return (cut.withColumn("_target", target)
            .withColumn("_runs_before", running("runs", before_this_ball()))
            .where((F.col("innings") != 2) | (F.col("_runs_before") <= F.col("_target")))
            .drop("_target", "_runs_before"))


def innings_totals(balls: DataFrame) -> DataFrame:
    """Runs, wickets and balls of every innings present."""
    return balls.groupBy(*INNINGS_KEY).agg(
        F.sum("runs").cast("bigint").alias("runs"),
        F.sum("wicket").cast("bigint").alias("wickets"),
        F.count(F.lit(1)).alias("balls"))


def batter_scores(balls: DataFrame) -> DataFrame:
    """Per batter on strike and innings: runs, balls faced, balls survived, out."""
    return balls.groupBy(*INNINGS_KEY, "batter").agg(
        F.sum("runs").cast("bigint").alias("runs"),
        F.count(F.lit(1)).alias("balls"),
        F.count_if(F.col("wicket") == 0).alias("balls_survived"),
        F.max(F.when(F.col("wicket") == 1, 1).otherwise(0)).cast("int").alias("out"))


def fall_of_wickets(balls: DataFrame) -> DataFrame:
    """Team score and wicket number at every wicket ball (running sums include the ball)."""
    return (balls.withColumn("score", running("runs"))
            .withColumn("wicket_no", running("wicket"))
            .where(F.col("wicket") == 1)
            .select(*INNINGS_KEY, "wicket_no", "seq", "batter", "score"))


def over_scores(balls: DataFrame) -> DataFrame:
    """Running runs and wickets at each sixth ball, unless ten wickets are down."""
    return (number_deliveries(balls)
            .withColumn("runs_so_far", running("runs"))
            .withColumn("wickets_so_far", running("wicket"))
            .where((F.col("ball_no") == BALLS_PER_OVER) & (F.col("wickets_so_far") < MAX_WICKETS))
            .select(*INNINGS_KEY, "over_no", F.col("runs_so_far").alias("runs"),
                    F.col("wickets_so_far").alias("wickets")))


def strike_rotation(balls: DataFrame, max_slot: int = 11) -> DataFrame:
    """Which batting slot faced each ball, from runs and wickets alone.

    The two ends swap on an odd number of runs and at the end of each over,
    so ``side`` is the parity of odd-run balls before this one plus the over
    number. Wicket w brings in batter w + 2 at the end where it fell, so the
    slot on strike is the latest wicket number at this ball's side plus two,
    or the opener of that side.
    """
    odd_before = F.coalesce(F.sum((F.col("runs") % 2 == 1).cast("int")).over(before_this_ball()), F.lit(0))
    numbered = number_deliveries(balls)
    side = ((odd_before + F.col("over_no") - 1) % 2).cast("int")
    with_side = (numbered.withColumn("side", side)
                 .withColumn("_w", F.when(F.col("wicket") == 1, running("wicket"))))
    last_w = {
        s: F.max(F.when(F.col("side") == s, F.col("_w"))).over(before_this_ball()) for s in (0, 1)
    }
    latest = F.when(F.col("side") == 0, last_w[0]).otherwise(last_w[1])
    slot = F.least(F.coalesce(latest + 2, F.col("side") + 1), F.lit(max_slot)).cast("int")
    return with_side.withColumn("slot", slot).drop("_w")


def top_scorer(balls: DataFrame, dismissed_only: bool = False) -> DataFrame:
    """Highest scorer of each innings; the earlier last ball, then the lower name, wins a tie.

    Everyone who faced a ball is ranked. With ``dismissed_only``, only
    batters who were out and scored at least one run can be top scorer.
    """
    per_batter = balls.groupBy(*INNINGS_KEY, "batter").agg(
        F.sum("runs").cast("bigint").alias("runs"), F.max("seq").alias("last_seq"),
        F.max("wicket").alias("_out"))
    if dismissed_only:
        per_batter = per_batter.where((F.col("_out") == 1) & (F.col("runs") > 0))
    rank = F.row_number().over(Window.partitionBy(*INNINGS_KEY).orderBy(
        F.col("runs").desc(), F.col("last_seq").asc(), F.col("batter").asc()))
    return (per_batter.withColumn("_rank", rank).where("_rank = 1")
            .select(*INNINGS_KEY, "batter", "runs"))


def _result_columns(totals: DataFrame, margin_offset: int) -> list[Column]:
    r1, r2, played2 = F.col("runs1"), F.col("runs2"), F.col("_has2") == 1
    winner = F.when(played2 & (r2 > r1), 2).when(played2 & (r1 > r2), 1)
    margin = (F.when(played2 & (r2 > r1), F.lit(MAX_WICKETS) - F.col("wickets2"))
              .when(played2 & (r1 > r2), r1 - r2 + margin_offset))
    kind = (F.when(played2 & (r2 > r1), "wickets").when(played2 & (r1 > r2), "runs")
            .when(played2, "tie"))
    return [winner.cast("int").alias("winner_innings"), margin.cast("int").alias("margin"),
            kind.alias("margin_type")]


def _innings_total(col: str, innings: int) -> Column:
    return F.coalesce(F.sum(F.when(F.col("innings") == innings, F.col(col))), F.lit(0)).cast("bigint")


def match_result(balls: DataFrame, margin_offset: int = 0) -> DataFrame:
    """Winner innings and margin per match from the kept balls.

    Innings 2 ahead wins by 10 minus its wickets; innings 1 ahead wins by the
    run difference (plus ``margin_offset``); equal totals are a tie; a match
    without innings-2 balls has no result.
    """
    totals = balls.groupBy("match_id").agg(
        _innings_total("runs", 1).alias("runs1"), _innings_total("wicket", 1).alias("wickets1"),
        _innings_total("runs", 2).alias("runs2"), _innings_total("wicket", 2).alias("wickets2"),
        F.max((F.col("innings") == 2).cast("int")).alias("_has2"))
    return totals.select("match_id", "runs1", "wickets1", "runs2", "wickets2",
                         *_result_columns(totals, margin_offset))


def match_summary(balls: DataFrame, margin_offset: int = 0) -> DataFrame:
    """Result, totals and top scorer of both innings per match, in one pass.

    Balls are summed per batter and innings, then per match; the top scorer
    of an innings is the batter with the most runs, then the earlier last
    ball, then the lower name (``min_by`` over that ordering). On data
    partitioned by ``match_id`` neither aggregate needs another shuffle.
    """
    per_batter = balls.groupBy(*INNINGS_KEY, "batter").agg(
        F.sum("runs").cast("bigint").alias("runs"), F.sum("wicket").cast("bigint").alias("wicket"),
        F.max("seq").alias("last_seq"))
    rank_key = F.struct((-F.col("runs")).alias("neg_runs"), "last_seq", "batter")

    def top(innings: int) -> Column:
        here = F.col("innings") == innings
        return F.min_by(F.when(here, F.col("batter")), F.when(here, rank_key))

    totals = per_batter.groupBy("match_id").agg(
        _innings_total("runs", 1).alias("runs1"), _innings_total("wicket", 1).alias("wickets1"),
        _innings_total("runs", 2).alias("runs2"), _innings_total("wicket", 2).alias("wickets2"),
        F.max((F.col("innings") == 2).cast("int")).alias("_has2"),
        top(1).alias("top1_batter"), top(2).alias("top2_batter"))
    return totals.select("match_id", "runs1", "wickets1", "runs2", "wickets2", "top1_batter",
                         "top2_batter", *_result_columns(totals, margin_offset))
