"""Career statistics as clustering features, and checks of the stored rates.

Batters are described by average, strike rate and balls faced; bowlers by
strike rate, economy and balls bowled. Features stay unscaled unless asked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["f1", "f2", "f3"]

# Which career column feeds each feature, per role.
ROLE_FEATURES = {
    "batting": ("average", "strike_rate", "balls"),
    "bowling": ("strike_rate", "economy", "balls"),
}


def project_features(careers: DataFrame, role: str) -> DataFrame:
    """``player, role, f1, f2, f3`` for every career row, repeats kept."""
    cols = ROLE_FEATURES[role]
    return careers.select(
        "player", F.lit(role).alias("role"),
        *[F.col(c).cast("double").alias(f) for c, f in zip(cols, FEATURES)])


def feature_rows(careers: DataFrame, role: str) -> DataFrame:
    """One feature row per distinct player string.

    When a player's rows disagree, the row with the most balls wins, then the
    most runs, then the highest features in order: the maximum of that
    struct, an aggregate with map-side combining.
    """
    f1, f2, f3 = ROLE_FEATURES[role]
    best = careers.groupBy("player").agg(F.max(F.struct(
        F.col("balls").alias("balls"), F.col("runs").alias("runs"),
        F.col(f1).cast("double").alias("f1"), F.col(f2).cast("double").alias("f2"),
        F.col(f3).cast("double").alias("f3"))).alias("b"))
    return best.select("player", F.lit(role).alias("role"), "b.f1", "b.f2", "b.f3")


def truncated_rate(numerator: Column, denominator: Column) -> Column:
    """floor(100 * numerator / denominator) / 100, or 0 when the denominator is 0."""
    return F.coalesce(F.floor(F.try_divide(100 * numerator.cast("double"), denominator)) / 100,
                      F.lit(0.0))


def rate_checks(role: str) -> dict[str, Column]:
    """Expected value of each stored rate from the counting columns."""
    c = F.col
    if role == "batting":
        return {
            "average": truncated_rate(c("runs"), c("innings") - c("not_outs")),
            "strike_rate": truncated_rate(100 * c("runs"), c("balls")),
        }
    return {
        "average": truncated_rate(c("runs"), c("wickets")),
        "economy": truncated_rate(6 * c("runs"), c("balls")),
        "strike_rate": truncated_rate(c("balls"), c("wickets")),
    }


TOLERANCE = 0.001


def formula_violations(careers: DataFrame, role: str) -> DataFrame:
    """One row per career row and stored rate that differs from its formula by more than 0.001."""
    checks = rate_checks(role)
    entries = F.array(*[F.struct(F.lit(name).alias("rate"), F.col(name).cast("double").alias("stored"),
                                 expected.alias("expected"))
                        for name, expected in checks.items()])
    return (careers.select(F.lit(role).alias("source"), "player", F.inline(entries))
            .where(F.abs(F.col("stored") - F.col("expected")) > TOLERANCE))
