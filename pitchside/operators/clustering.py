"""K-means over player features, assignment to centres, and cluster summaries.

Training uses Spark ML's distributed k-means (k-means|| start, Lloyd steps).
Its result is then refined with further Lloyd steps expressed as DataFrame
aggregates until the labels are a fixed point: every player sits with the
nearest mean of its own cluster. Only the k centres (3 numbers each) and a
few counts ever reach the driver; assignment is a column expression with the
centres as literals, so it needs no join and no shuffle.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from pitchside.operators.features import FEATURES

Centres = list[tuple[float, float, float]]
TOLERANCE = 1e-9
# Centres that move less than this have settled; one row in a cluster of millions still moves them more.
SETTLED = 1e-6
FITS_AT_ONCE = 6


def squared_distance(centre, cols=FEATURES) -> Column:
    return sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, centre))


def nearest_centre(centres: Centres, cols=FEATURES) -> Column:
    """Label of the centre at the smallest squared distance; the lower label wins a tie."""
    candidates = [F.struct(squared_distance(c, cols).alias("d"), F.lit(i).alias("label"))
                  for i, c in enumerate(centres)]
    return F.array_min(F.array(*candidates))["label"].cast("int")


def _means(labelled: DataFrame, label: str = "label") -> dict[int, tuple[tuple[float, ...], int]]:
    rows = labelled.groupBy(label).agg(
        *[F.avg(c).alias(c) for c in FEATURES], F.count(F.lit(1)).alias("n")).collect()
    return {r[label]: (tuple(r[c] for c in FEATURES), r["n"]) for r in rows}


def _farthest_point(labelled: DataFrame, centres: Centres) -> tuple[float, ...] | None:
    """The row farthest from its assigned centre (ties broken by feature values)."""
    dist = F.element_at(F.array(*[squared_distance(c) for c in centres]), F.col("label") + 1)
    top = (labelled.withColumn("_d", dist)
           .orderBy(F.col("_d").desc(), *[F.col(c).desc() for c in FEATURES]).limit(1).collect())
    return tuple(top[0][c] for c in FEATURES) if top else None


def lloyd_refine(features: DataFrame, centres: Centres, k: int) -> Centres:
    """Lloyd steps until no row is nearer to another cluster's mean than to its own.

    Each step is two aggregates over the (persisted) features, so it should
    start from centres that have almost settled. When fewer than
    k labels are in use, the row farthest from its centre starts a new
    cluster, so k labels are used whenever there are k distinct rows.

    A row counts as nearer only if its squared distance falls by more than the
    relative ``TOLERANCE``. Sums depend on the order of the rows, so the means
    of the same clusters differ in their last digits from pass to pass; rows
    halfway between two means could change sides forever. A few more steps let
    true ties settle.
    """
    centres, ties, target = list(centres)[:k], 0, None
    while True:
        labelled = features.withColumn("label", nearest_centre(centres))
        means = _means(labelled)
        new = [means[i][0] for i in sorted(means)]
        if len(new) < k and target is None:
            target = features.select(*FEATURES).distinct().limit(k).count()
        if len(new) < (target or 0):
            centres = new + [_farthest_point(labelled, centres)]
            continue
        if len(new) < len(centres):
            centres = new
            continue
        own = F.element_at(F.array(*[squared_distance(c) for c in new]), F.col("label") + 1)
        least = F.array_min(F.array(*[squared_distance(c) for c in new]))
        nearer, changed = labelled.agg(F.count_if(own > least * (1 + TOLERANCE)),
                                       F.count_if(F.col("label") != nearest_centre(new))).first()
        ties += not nearer
        if not changed or ties > 3:
            return new
        centres = new


def fit_kmeans(features: DataFrame, k: int = 8, seed: int = 1, max_iter: int = 10_000) -> Centres:
    """Centres of a stable k-means partition of ``features`` (``f1, f2, f3``).

    More rows take more steps to settle. Spark ML takes them all, since its
    steps are far cheaper than those of ``lloyd_refine``, which confirms the end.
    """
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=SETTLED, featuresCol="features").fit(assembled)
    start = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    return lloyd_refine(features, start, k)


def assign(features: DataFrame, centres: Centres, label: str = "cluster_number") -> DataFrame:
    """Label every row with its nearest centre."""
    return features.withColumn(label, nearest_centre(centres))


def centre_table(spark, role: str, features: DataFrame, centres: Centres) -> DataFrame:
    """``role, cluster_number, f1, f2, f3, size`` for fitted centres."""
    sizes = assign(features, centres).groupBy("cluster_number").agg(
        F.count(F.lit(1)).alias("size"))
    rows = [(role, i, *map(float, c)) for i, c in enumerate(centres)]
    table = spark.createDataFrame(
        rows, "role string, cluster_number int, f1 double, f2 double, f3 double")
    return table.join(sizes, "cluster_number", "left").select(
        "role", "cluster_number", *FEATURES, F.coalesce("size", F.lit(0)).alias("size"))


def first_players_as_centres(features: DataFrame, k: int = 8) -> Centres:
    """Feature rows of the first k players in code-point order (a top-k, not a sort)."""
    rows = features.orderBy("player").limit(k).collect()
    return [tuple(r[c] for c in FEATURES) for r in rows]


def scale_features(features: DataFrame) -> tuple[DataFrame, list[float]]:
    """Divide each feature by its sample standard deviation (left as is when 0); no centring."""
    row = features.agg(*[F.stddev_samp(c).alias(c) for c in FEATURES]).first()
    sd = [float(row[c]) if row[c] not in (None, 0.0) and row[c] == row[c] else 1.0 for c in FEATURES]
    scaled = features.select(
        *[c for c in features.columns if c not in FEATURES],
        *[(F.col(c) / F.lit(s)).alias(c) for c, s in zip(FEATURES, sd)])
    return scaled, sd


def sweep(features: DataFrame, ks, seed: int = 1, max_iter: int = 100) -> list[tuple[int, float, float]]:
    """Cost and silhouette of a k-means fit for every k in ``ks``.

    A fit is a long chain of short passes that leave most of a cluster idle,
    so the fits run side by side.
    """
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="prediction",
                                    distanceMeasure="squaredEuclidean")

    def fit(k: int) -> tuple[int, float, float]:
        model = KMeans(k=k, seed=seed, maxIter=max_iter).fit(assembled)
        predictions = model.transform(assembled)
        used = predictions.select("prediction").distinct().count()
        silhouette = evaluator.evaluate(predictions) if used > 1 else None
        return k, float(model.summary.trainingCost), silhouette

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        return list(pool.map(inheritable_thread_target(features.sparkSession)(fit), ks))


def cluster_profiles(labelled: DataFrame) -> DataFrame:
    """Size, mean features and within-cluster squared error per ``(role, cluster_number)``.

    Two passes: the means (at most one row per cluster, broadcast back), then
    the squared distances to them, so no sum-of-squares cancellation.
    """
    key = ["role", "cluster_number"]
    means = labelled.groupBy(*key).agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(c) for c in FEATURES])
    m = means.select(*key, *[F.col(c).alias("m_" + c) for c in FEATURES])
    sq = sum((F.col(c) - F.col("m_" + c)) ** 2 for c in FEATURES)
    cost = labelled.join(F.broadcast(m), key).groupBy(*key).agg(F.sum(sq).alias("cost"))
    return means.join(cost, key).select(*key, "size", *FEATURES, "cost")


def label_centres(labelled: DataFrame) -> DataFrame:
    """The mean features of each cluster's members, one row per role: ``role, centres``.

    ``centres`` is an array of ``cluster_number, f1, f2, f3``, as long as the
    number of clusters in use.
    """
    means = labelled.groupBy("role", "cluster_number").agg(*[F.avg(c).alias(c) for c in FEATURES])
    return means.groupBy("role").agg(F.array_sort(F.collect_list(F.struct("cluster_number", *FEATURES))).alias("centres"))


def nearest_label(features: DataFrame, centres: DataFrame) -> DataFrame:
    """Each player's nearest saved centre: ``player, role, cluster_number, distance`` (to six decimals).

    The lowest number wins a tie. Both are null if the role has no centre. A
    role has one row of centres, so each player meets one row.
    """
    def candidate(centre: Column) -> Column:
        apart = sum((F.col(c) - centre[c]) ** 2 for c in FEATURES)
        return F.struct(apart.alias("apart"), centre["cluster_number"].alias("label"))

    best = F.array_min(F.transform("centres", candidate))
    return (features.join(F.broadcast(centres), "role", "left").withColumn("best", best)
            .select("player", "role", F.col("best.label").alias("cluster_number"),
                    F.round(F.sqrt("best.apart"), 6).alias("distance")))
