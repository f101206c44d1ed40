"""Player segmentation jobs: features, k-means, labels and cluster summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside import sinks
from pitchside.operators import clustering as C
from pitchside.operators import features as FT
from pitchside.operators import labels as L
from pitchside.session import run_folder
from pitchside.sources.tables import read_table

K = 8
SEED = 1
ROLE_TABLES = {"batting": "batting_careers", "bowling": "bowling_careers"}


def _features(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    return FT.feature_rows(read_table(spark, data_dir, ROLE_TABLES[role]), role)


def project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and the three clustering statistics of every career row, per role."""
    return FT.project_features(read_table(spark, data_dir, "batting_careers"), "batting") \
        .unionByName(FT.project_features(read_table(spark, data_dir, "bowling_careers"), "bowling"))


def stat_formula_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career rows whose stored rates disagree with the truncated formulas."""
    return FT.formula_violations(read_table(spark, data_dir, "batting_careers"), "batting") \
        .unionByName(FT.formula_violations(read_table(spark, data_dir, "bowling_careers"), "bowling"))


def _fit(spark: SparkSession, data_dir: str, role: str, k: int = K, scale: bool = False):
    feats = _features(spark, data_dir, role)
    space = C.scale_features(feats)[0] if scale else feats
    cached = space.persist()
    centres = C.fit_kmeans(cached, k, SEED)
    cached.unpersist()
    return feats, space, centres


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight unscaled k-means centres per role with their sizes."""
    tables = []
    for role in ROLE_TABLES:
        feats, _, centres = _fit(spark, data_dir, role)
        tables.append(C.centre_table(spark, role, feats, centres))
    return tables[0].unionByName(tables[1])


def _segment(spark: SparkSession, data_dir: str, role: str, k: int = K) -> tuple[DataFrame, list]:
    feats, _, centres = _fit(spark, data_dir, role, k)
    return C.assign(feats, centres).select("player", "cluster_number"), centres


def segment(spark: SparkSession, data_dir: str, role: str, database: str = "player_segments",
            k: int = K) -> DataFrame:
    """Cluster one role's players, store the labels, keep the centres.

    Labels go to a headerless ``player,cluster_number`` CSV folder (replaced)
    and into the role's assignments table of ``database`` (rows replaced);
    the fitted centres are saved for later runs.
    """
    labels, centres = _segment(spark, data_dir, role, k)
    labels = sinks.snapshot(spark, labels, run_folder(spark, f"segments/{role}", data_dir))
    sinks.write_label_csv(labels, run_folder(spark, f"segments/{role}_csv", data_dir))
    centre_rows = [(role, i, *map(float, c)) for i, c in enumerate(centres)]
    sinks.save_version(spark, spark.createDataFrame(
        centre_rows, "role string, cluster_number int, f1 double, f2 double, f3 double"),
        run_folder(spark, f"segments/{role}_centres", data_dir))
    table = "batters" if role == "batting" else "bowlers"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} "
              f"LOCATION '{run_folder(spark, 'databases/' + database)}'")
    sinks.write_label_table(spark, labels, f"{database}.{table}", run_folder(spark, f"databases/{database}/{table}", data_dir))
    return labels


def segment_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight batter clusters by average, strike rate and balls faced; labels stored."""
    return segment(spark, data_dir, "batting")


def segment_bowlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight bowler clusters by strike rate, economy and balls bowled; labels stored."""
    return segment(spark, data_dir, "bowling")


def scaled_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters per role after scaling each feature to unit sample deviation."""
    out = []
    for role in ROLE_TABLES:
        _, space, centres = _fit(spark, data_dir, role, scale=True)
        out.append(C.assign(space, centres).select("player", "role", "cluster_number"))
    return out[0].unionByName(out[1])


def _fixed_centres(spark: SparkSession, data_dir: str, role: str):
    feats = _features(spark, data_dir, role)
    return feats, C.first_players_as_centres(feats, K)


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of eight given centres per role (centre c = the (c+1)-th player by name)."""
    out = []
    for role in ROLE_TABLES:
        feats, centres = _fixed_centres(spark, data_dir, role)
        out.append(C.assign(feats, centres).select("player", "role", "cluster_number"))
    return out[0].unionByName(out[1])


def assigned_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's assigned centre as three numbers to three decimals."""
    out = []
    for role in ROLE_TABLES:
        feats, centres = _fixed_centres(spark, data_dir, role)
        centre_cols = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
        labelled = C.assign(feats, centres)
        chosen = F.element_at(centre_cols, F.col("cluster_number") + 1)
        rendered = F.format_string("%.3f %.3f %.3f", chosen[0], chosen[1], chosen[2])
        out.append(labelled.select("player", "role", "cluster_number", rendered.alias("center")))
    return out[0].unionByName(out[1])


def kmeans_sweep(spark: SparkSession, data_dir: str, ks=(2, 4, 6, 8, 10, 12)) -> DataFrame:
    """Cost and silhouette per role and k, to choose the number of clusters."""
    rows = []
    for role in ROLE_TABLES:
        feats = _features(spark, data_dir, role).persist()
        distinct = feats.select(*FT.FEATURES).distinct().limit(max(ks)).count()
        for k, cost, silhouette in C.sweep(feats, [k for k in ks if k <= distinct]):
            rows.append((role, k, cost, silhouette))
        # No partition into more clusters than distinct rows exists.
        rows += [(role, k, None, None) for k in ks if k > distinct]
        feats.unpersist()
    return spark.createDataFrame(rows, "role string, k int, cost double, silhouette double")


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean statistics and squared error of every stored cluster."""
    labels = L.current_labels(read_table(spark, data_dir, "assignment_log"), K)
    feats = _features(spark, data_dir, "batting").unionByName(_features(spark, data_dir, "bowling"))
    return C.cluster_profiles(feats.join(labels, ["player", "role"]))



def save_label_centres(spark: SparkSession, data_dir: str) -> None:
    """Save the mean features of every current cluster, so that a later run can label new players."""
    labels = L.current_labels(read_table(spark, data_dir, "assignment_log"), K)
    feats = _features(spark, data_dir, "batting").unionByName(_features(spark, data_dir, "bowling"))
    sinks.save_version(spark, C.label_centres(feats.join(labels, ["player", "role"])),
                       run_folder(spark, "segments/label_centres", data_dir))


def label_from_centres(spark: SparkSession, data_dir: str, table: str = "extended_assignments") -> DataFrame:
    """Label the players without a current label from the saved centres, without fitting or averaging anything.

    The centres may come from another process (``save_label_centres``). The new
    labels are added to the current ones in ``table``; no label changes.
    Returns the new players with the distance to their centre.
    """
    centres = sinks.saved_version(spark, run_folder(spark, "segments/label_centres", data_dir))
    if centres is None:
        raise FileNotFoundError(f"no centres are saved for {data_dir}: run save_label_centres first")
    labels = L.current_labels(read_table(spark, data_dir, "assignment_log"), K)
    feats = _features(spark, data_dir, "batting").unionByName(_features(spark, data_dir, "bowling"))
    new = sinks.snapshot(spark, C.nearest_label(feats.join(labels, ["player", "role"], "left_anti"), centres),
                         run_folder(spark, "segments/new_players", data_dir))
    sinks.write_table(spark, labels.unionByName(new.drop("distance").where(F.col("cluster_number").isNotNull())), table,
                      run_folder(spark, f"tables/{table}", data_dir))
    return new


def label_new_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put players who have no cluster yet into the existing clusters, without fitting them again."""
    save_label_centres(spark, data_dir)
    return label_from_centres(spark, data_dir)
