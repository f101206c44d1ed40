"""Column expressions that turn cell counters into probabilities and draws.

A cell holds the eleven counters of one batter kind against one bowler kind
(see ``pitchside.schemas.COUNTERS``). All expressions here are built-in Spark
SQL, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchside.schemas import OUTCOMES

# When a cell has no non-dismissal ball, every run outcome is equally likely.
UNIFORM_OUTCOME = 0.125
# Per-ball survival of a cell that has seen no ball at all.
EMPTY_CELL_SURVIVAL = 0.95
# A batter is expected to be out on the first ball where survival drops to one half.
HALF_LIFE = 0.5


def outcome_probability(r: Column, balls: Column, dismissals: Column) -> Column:
    """p = r / (balls - dismissals), or 1/8 when that divisor is 0. Not renormalised."""
    return F.coalesce(F.try_divide(r, balls - dismissals), F.lit(UNIFORM_OUTCOME))


def outcome_probabilities(prefix: str = "") -> Column:
    """The eight outcome probabilities of a cell as ``array<double>``."""
    balls, dismissals = F.col(prefix + "balls"), F.col(prefix + "dismissals")
    return F.array(*[outcome_probability(F.col(prefix + r), balls, dismissals) for r in OUTCOMES])


def running_sum(values: Column) -> Column:
    """Prefix sums of an array, summed left to right."""
    return F.transform(
        values,
        lambda _, i: F.aggregate(F.slice(values, 1, i + 1), F.lit(0.0), lambda acc, x: acc + x))


def expected_runs(p: Column) -> Column:
    """Sum of i * p[i] over the outcomes of a probability array."""
    return F.aggregate(F.transform(p, lambda x, i: x * i), F.lit(0.0), lambda acc, x: acc + x)


def survival(dismissals: Column, balls: Column) -> Column:
    """Per-ball survival 1 - dismissals / balls, or 0.95 for a cell with no balls."""
    return F.coalesce(F.lit(1.0) - F.try_divide(dismissals, balls), F.lit(EMPTY_CELL_SURVIVAL))


def out_ball(s: Column, never: Column | None = None) -> Column:
    """Ball on which the running survival first reaches one half.

    floor(ln 0.5 / ln s) + 1; ball 1 when s is 0; ``never`` (null by default)
    when s is 1 and the batter is never expected to be out.
    """
    never = F.lit(None).cast("int") if never is None else never
    return (F.when(s <= 0, F.lit(1))
            .when(s >= 1, never)
            .otherwise((F.floor(F.lit(math.log(HALF_LIFE)) / F.ln(s)) + 1).cast("int")))


def uniform_draw(seed: int, *keys: Column) -> Column:
    """A repeatable uniform number in [0, 1) from a seed and key columns.

    The first 8 hex digits of md5('seed:key1:key2:...') read as an unsigned
    integer and divided by 2^32. It depends only on the keys, never on
    partitioning or task order, unlike ``rand(seed)``.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys])
    hashed = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return hashed / F.lit(float(2 ** 32))


def pick_outcome(u: Column, cdf: Column) -> Column:
    """Outcome i in 1..7 when cdf[i-1] < u <= cdf[i]; otherwise 0.

    A draw above the last bound (the cell's probabilities sum to less than 1)
    also gives 0.
    """
    expr = F.lit(0)
    for i in range(7, 0, -1):
        expr = F.when((F.get(cdf, i - 1) < u) & (u <= F.get(cdf, i)), F.lit(i)).otherwise(expr)
    return expr
