"""Cluster labels: choosing the current label, inverting and merging label runs.

Label rows come from several clustering runs. The current label of a player
in a role is the one written last; a run that wrote two labels for one player
at the same time resolves to the higher label. Names are matched exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL_KEY = ["player", "role"]


def current_labels(log: DataFrame, k: int | None = None) -> DataFrame:
    """One current ``(player, role, cluster_number)`` per player and role.

    Null labels are ignored; among the rows with the latest ``written_at`` the
    highest label wins. With ``k`` given, a current label outside 0..k-1
    does not count (the player is treated as unlabelled).

    A single aggregate with map-side combining: ``max`` of a
    ``(written_at, cluster_number)`` struct orders by time, then label.
    """
    latest = (log.where(F.col("cluster_number").isNotNull())
              .groupBy(*LABEL_KEY)
              .agg(F.max(F.struct("written_at", "cluster_number")).alias("m"))
              .select(*LABEL_KEY, F.col("m.cluster_number").alias("cluster_number")))
    if k is not None:
        latest = latest.where(F.col("cluster_number").between(0, k - 1))
    return latest


def role_labels(labels: DataFrame, role: str, player_col: str, label_col: str) -> DataFrame:
    """Labels of one role, renamed for joining to a player column."""
    return (labels.where(F.col("role") == role)
            .select(F.col("player").alias(player_col), F.col("cluster_number").alias(label_col)))


def cluster_members(labels: DataFrame) -> DataFrame:
    """Sorted member list and size of every used ``(role, cluster_number)``.

    A cluster is one group, so its list is as long as the cluster; use it
    for reporting, and keep the long ``labels`` table for joins.
    """
    return (labels.groupBy("role", "cluster_number")
            .agg(F.array_sort(F.collect_set("player")).alias("members"))
            .withColumn("n_members", F.size("members").cast("bigint")))


def merge_label_runs(log: DataFrame) -> DataFrame:
    """Merge the newest labelling run into the earlier labels.

    The newest run is every non-null row written at the latest time in the
    log. A player it labels takes the new label (the highest if it wrote
    several); every other player keeps its current label from older rows.
    Merging the same run again changes nothing.
    """
    labelled = log.where(F.col("cluster_number").isNotNull())
    # One scalar reaches the driver: the time of the newest run.
    newest_at = labelled.agg(F.max(F.unix_micros("written_at"))).first()[0]
    if newest_at is None:
        return current_labels(labelled)
    is_new = F.unix_micros("written_at") == F.lit(newest_at)
    new = current_labels(labelled.where(is_new))
    old = current_labels(labelled.where(~is_new))
    return old.join(new, LABEL_KEY, "left_anti").unionByName(new)
