"""Mix sources to target weights by budgeting down a tree of groups.

A token budget flows from the root through the levels (for example domain,
language, source). Children share their parent's budget by weight. A child
that has too little text takes what it has, and its siblings share the rest
before anything goes back up the tree. Each leaf then contributes whole
epochs and a prefix of one more, in a seeded random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.store import keep
from pitchside.llm.tokens import default_vocabulary, token_count

Path = tuple[str | None, ...]


def same_keys(left: list[str], right: list[str]) -> Column:
    """Equality of several columns, where nulls equal each other."""
    match = F.lit(True)
    for a, b in zip(left, right, strict=True):
        match = match & F.col(a).eqNullSafe(F.col(b))
    return match


def _at_path(levels: list[str], path: Path) -> Column:
    """Whether a row lies at or under the node that ``path`` leads to."""
    here = F.lit(True)
    for level, part in zip(levels, path):
        here = here & F.col(level).eqNullSafe(F.lit(part))
    return here


def share_budget(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, none above its ``room``.

    In order of room per weight, children fill up while an equal rate would
    overfill them; the others share what is left. Adds ``share``.
    """
    siblings = Window.partitionBy(*parents)
    earlier = siblings.orderBy(F.col("room") / F.col("weight"), "node").rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.withColumns({
        "room_before": F.coalesce(F.sum("room").over(earlier), F.lit(0.0)),
        "weight_left": F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))})
    rate = (F.col("budget") - F.col("room_before")) / F.col("weight_left")
    nodes = nodes.withColumn("full", F.col("room") <= F.col("weight") * rate)
    of_full = F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(siblings)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(siblings)
    rest = F.col("weight") * (F.col("budget") - of_full) / open_weight
    return (nodes.withColumn("share", F.when(F.col("full"), F.col("room")).otherwise(rest))
            .drop("room_before", "weight_left", "full"))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[Path, float], budget: float,
                 epochs: float, temperature: float) -> DataFrame:
    """Budget of every leaf: the columns ``levels``, ``tokens`` and ``share``.

    ``weights`` maps a path from the root to its weight among its siblings.
    A node without one weighs its own tokens to the power ``temperature``.
    Leaves under a node of weight 0 get nothing and count as no room anywhere
    above, so what they leave goes to branches that can use it.
    """
    for path, value in weights.items():
        if value <= 0:
            leaves = leaves.filter(~_at_path(levels, path))
    above = leaves.sparkSession.createDataFrame([(float(budget),)], "budget double")
    for depth in range(1, len(levels) + 1):
        own, parents = levels[:depth], levels[:depth - 1]
        weight = F.pow(F.col("tokens").cast("double"), F.lit(temperature))
        for path, value in weights.items():
            if len(path) == depth:
                weight = F.when(_at_path(own, path), F.lit(float(value))).otherwise(weight)
        nodes = (leaves.groupBy(*own).agg(F.sum("tokens").alias("tokens"))
                 .withColumns({"room": F.col("tokens") * float(epochs), "weight": weight,
                               "node": F.col(own[-1])})
                 .filter("tokens > 0"))
        renamed = above.select("budget", *[F.col(p).alias(f"_up{i}") for i, p in enumerate(parents)])
        if parents:
            nodes = nodes.join(renamed, same_keys(parents, [f"_up{i}" for i in range(len(parents))]))
        else:
            nodes = nodes.withColumn("budget", F.least(F.lit(float(budget)), F.sum("room").over(Window.partitionBy())))
        above = share_budget(nodes, parents).select(*own, "tokens", F.col("share").alias("budget"))
    return above.withColumnRenamed("budget", "share")


def plan_mix(documents: DataFrame, levels: dict[str, Column], weights: dict[Path, float] | None = None,
             budget: float | None = None, epochs: float = 4.0, temperature: float = 0.7, seed: int = 7,
             rows_per_bucket: int = 100_000, vocabulary: str | None = None,
             columns: list[str] | None = None) -> DataFrame:
    """Decide how often each document is used; adds ``tokens``, ``copies`` and the level columns.

    ``levels`` names the tree's levels from the top and how to read them from
    a row. ``budget`` is the number of tokens wanted, by default all there
    are. Tokens are counted with ``vocabulary``, the one that packing uses. A leaf with room for 2.3
    epochs uses each document twice, and documents for another 0.3 epochs a
    third time: the first ones in an order drawn from the seed and the epoch,
    up to the document whose middle passes the mark.

    Null texts count as empty; they follow their leaf's order but use up
    nothing. Nulls in a level are a group of their own. Equal rows are used
    equally often. Existing columns with the added names are replaced.

    With ``columns``, only these columns of ``documents`` are returned. They
    are stored with the token counts, so each text is tokenized once. Without
    it, texts are not stored: they and their counts are read anew for the result.
    """
    names = [f"mix_{name}" for name in levels]
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = documents.withColumns({
        **dict(zip(names, levels.values(), strict=True)),
        "tokens": token_count(text, vocabulary or default_vocabulary()), "mix_row": F.xxhash64("doc_id", text)})
    own = [*names, "tokens", "mix_row"]
    stored = keep(marked.select(*[F.col(f"`{c}`") for c in columns or [] if c not in own], *own))
    narrow = stored.select(*own)
    leaves = keep(narrow.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows")))
    totals = leaves.agg(F.sum("tokens"), F.sum("rows")).first()
    wanted = float(totals[0] or 0) if budget is None else float(budget)
    plan = leaf_budgets(leaves, names, weights or {}, wanted, epochs, temperature)
    plan = keep(plan.select(
        *[F.col(name).alias(f"leaf_{name}") for name in names],
        F.floor(F.col("share") / F.col("tokens") + 1e-9).cast("int").alias("epochs"),
        F.greatest(F.col("share") - F.floor(F.col("share") / F.col("tokens") + 1e-9) * F.col("tokens"),
                   F.lit(0.0)).alias("rest")))
    leaf = [f"leaf_{name}" for name in names]

    # The order is a hash, so a prefix of it is a threshold. Sums over ranges of
    # the hash find the range where a leaf's budget ends; only that one is sorted.
    ranges = max(1, (totals[1] or 0) // rows_per_bucket)
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.coalesce("epochs", F.lit(0)), "mix_row"), 2)
    placed = (narrow.join(plan, same_keys(names, leaf)).withColumn("place", place)
              .withColumn("range", F.floor(F.col("place") / F.lit(2.0 ** 62) * ranges).cast("int")))
    sums = placed.groupBy(*leaf, "rest", "range").agg(F.sum("tokens").alias("tokens"))
    before = Window.partitionBy(*leaf).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    edge = sums.filter((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("tokens") > F.col("rest")))
    edge = edge.select(*[F.col(c).alias(f"edge_{c}") for c in leaf], F.col("range").alias("edge_range"), "before")
    inside = Window.partitionBy(*leaf).orderBy("place")
    cut = (placed.join(edge, same_keys([*leaf, "range"], [*[f"edge_{c}" for c in leaf], "edge_range"]))
           .withColumn("used", F.col("before") + F.sum("tokens").over(inside))
           .withColumn("over", F.col("used") - F.col("tokens") / 2 > F.col("rest"))
           .groupBy(*leaf).agg(F.coalesce(F.min(F.when(F.col("over"), F.col("place"))),
                                          F.max("place") + 1).alias("stop")))
    cut = cut.select(*[F.col(c).alias(f"cut_{c}") for c in leaf], "stop")
    plan = keep(plan.join(cut, same_keys(leaf, [f"cut_{c}" for c in leaf]), "left").select(*leaf, "epochs", "stop"))

    used = (marked if columns is None else stored).join(plan, same_keys(names, leaf), "left")
    extra = F.coalesce((place < F.col("stop")).cast("int"), F.lit(0))
    return (used.withColumn("copies", F.coalesce("epochs", F.lit(0)) + extra)
            .drop("mix_row", "epochs", "stop", *leaf))


def mix_documents(documents: DataFrame, levels: dict[str, Column], **options) -> DataFrame:
    """The mixed corpus itself: every document as often as ``plan_mix`` decides, with its own columns."""
    planned = plan_mix(documents, levels, **options).filter("copies > 0")
    repeated = planned.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*[F.col(f"`{c}`") for c in documents.columns])


def form_language_source(long_text: int = 4000) -> dict[str, Column]:
    """The usual tree: long or short form as domain, then language, then source."""
    size = F.octet_length(F.coalesce(F.col("text"), F.lit("")))
    return {"domain": F.when(size >= long_text, "long").otherwise("short"), "lang": F.col("lang"),
            "source": F.col("source")}


# Long-form text is worth more per token than short snippets.
FORM_WEIGHTS: dict[Path, float] = {("long",): 0.6, ("short",): 0.4}
