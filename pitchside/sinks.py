"""Writing results: catalog tables, CSV label folders and snapshots.

Tables and snapshots are versioned. Each run writes to a new folder and then
switches readers to it, so a later run never breaks what an earlier one
returned, and no reader sees half a result.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchside.session import run_folder

# CSV tables strip outer white space from values unless told not to.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


class Buckets(NamedTuple):
    """Rows dealt over ``count`` buckets by the first column of ``sort_by`` and sorted by all of them.

    ``split_by`` names a column whose values get a subfolder each, with buckets of its own.
    """

    count: int
    sort_by: Sequence[str]
    split_by: str


def absolute_path(spark: SparkSession, path: str) -> str:
    """``path`` in full: tables start a relative one from the warehouse, other writers from the working folder."""
    context = spark.sparkContext
    found = context._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(found).toString()


def _write_buckets(spark: SparkSession, df: DataFrame, path: str, buckets: Buckets) -> None:
    """Spark writes buckets only as a table: this one is dropped at once, and its files stay."""
    table = f"buckets_{uuid.uuid4().hex}"
    (df.write.format("parquet").option("path", path).partitionBy(buckets.split_by)
     .bucketBy(buckets.count, buckets.sort_by[0]).sortBy(*buckets.sort_by).saveAsTable(table))
    spark.sql(f"DROP TABLE {table}")


def save_version(spark: SparkSession, df: DataFrame, folder: str, fmt: str = "parquet", version: str | None = None,
                 buckets: Buckets | None = None, **options: str) -> str:
    """Write ``df`` to a new subfolder of ``folder`` and record it as the current version; returns its path.

    Nothing is overwritten, so results of earlier runs stay readable. The
    record is one small file, added only when the version is complete.
    """
    path = f"{folder}/{version or uuid.uuid4().hex}"
    if buckets:
        _write_buckets(spark, df, path, buckets)
    else:
        df.write.format(fmt).options(**options).save(path)
    record = spark.createDataFrame([(path,)], "path string").select("path", F.current_timestamp().alias("saved_at"))
    record.coalesce(1).write.mode("append").parquet(f"{folder}/versions")
    return path


def saved_version(spark: SparkSession, folder: str) -> DataFrame | None:
    """The current version under ``folder``, also one saved by another process; None if there is none."""
    try:
        versions = spark.read.schema("path string, saved_at timestamp").parquet(f"{folder}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return spark.read.parquet(versions.agg(F.max_by("path", "saved_at")).first()[0])


def write_table(spark: SparkSession, df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Make ``df`` the content of table ``name``; readers switch to it at once.

    The rows go to a new version under ``folder``, so results that were read
    from the table before stay valid.
    """
    path = save_version(spark, df, folder or run_folder(spark, f"tables/{name}"))
    return point_table_at(spark, name, path, df.schema)


def write_label_table(spark: SparkSession, labels: DataFrame, name: str, folder: str) -> DataFrame:
    """Make ``labels`` the content of the comma-delimited table ``name``, names kept exactly."""
    path = save_version(spark, labels, folder, "csv", **EXACT_TEXT)
    return point_table_at(spark, name, path, labels.schema, "csv", EXACT_TEXT)


def write_label_csv(df: DataFrame, path: str) -> None:
    """Write ``player,cluster_number`` lines, no header and no quoting, replacing ``path``.

    Names are written exactly as they are; the label is the last field, so a
    reader splits on the last comma.
    """
    line = F.concat_ws(",", F.col("player"), F.col("cluster_number").cast("string"))
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def read_label_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by ``write_label_csv``."""
    parts = F.regexp_extract(F.col("value"), r"^(.*),(-?[0-9]+)$", 1), \
        F.regexp_extract(F.col("value"), r"^(.*),(-?[0-9]+)$", 2)
    return spark.read.text(path).select(parts[0].alias("player"),
                                        parts[1].cast("int").alias("cluster_number"))


def snapshot(spark: SparkSession, df: DataFrame, folder: str, version: str | None = None,
             buckets: Buckets | None = None) -> DataFrame:
    """Save ``df`` as the current version under ``folder`` and read it back.

    The read-back also cuts the lineage: later stages start from the files.
    """
    return spark.read.schema(df.schema).parquet(save_version(spark, df, folder, version=version, buckets=buckets))


def table_over_buckets(spark: SparkSession, name: str, path: str, schema: StructType, buckets: Buckets) -> DataFrame:
    """Make the bucket files at ``path`` the content of table ``name``; the files of other versions stay."""
    if spark.catalog.tableExists(name):
        _refuse_managed(spark, name)
        spark.sql(f"DROP TABLE {name}")
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({buckets.sort_by[0]}) "
              f"SORTED BY ({', '.join(buckets.sort_by)}) INTO {buckets.count} BUCKETS LOCATION '{path}'")
    return spark.table(name)


def _refuse_managed(spark: SparkSession, name: str) -> None:
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} is a managed table; replacing it would delete its data")


def point_table_at(spark: SparkSession, name: str, path: str, schema: StructType, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> DataFrame:
    """Switch readers of table ``name`` to the files at ``path``.

    An existing table only changes its location, in one step, so readers always
    find it. It is created anew if its columns changed. Tables are external:
    neither way touches the files of other versions.
    """
    if spark.catalog.tableExists(name):
        _refuse_managed(spark, name)
        if [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in schema]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path, fmt, schema, **(options or {}))
    return spark.table(name)
