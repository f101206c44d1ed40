"""Readers for the input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir`` read with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_positional(spark: SparkSession, path: str, schema: T.StructType,
                    fmt: str = "parquet") -> DataFrame:
    """Read a file whose columns are known by position only.

    The stored column names are ignored; column i gets the i-th declared
    name and type. A file with another column count, or a value that does not
    fit its declared type, stops the job (strict casts raise under ANSI mode).
    """
    raw = spark.read.format(fmt).load(path)
    if len(raw.columns) != len(schema.fields):
        raise ValueError(
            f"{path}: {len(raw.columns)} columns, the declared schema has {len(schema.fields)}")
    return raw.select([
        _exact_cast(F.col(f"`{src.name}`"), src.dataType, field).alias(field.name)
        for src, field in zip(raw.schema.fields, schema.fields)
    ])


def _exact_cast(value: Column, stored: T.DataType, field: T.StructField) -> Column:
    """Cast to the declared type; a number that would lose its fraction stops the job."""
    cast = value.cast(field.dataType)
    if not (isinstance(field.dataType, T.IntegralType) and isinstance(stored, T.FractionalType)):
        return cast
    return F.when(value.isNull() | (cast.cast(stored) == value), cast).otherwise(
        F.raise_error(F.concat(F.lit(f"{field.name} is not a whole number: "), value.cast("string"))).cast(field.dataType))


def read_stats_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headerless comma-separated statistics with a positional schema.

    Fields are never quoted in these files, so quoting is switched off. The
    reader fails fast on a row that does not fit the schema instead of
    dropping it or setting it to null.
    """
    return (spark.read.schema(schema)
            .option("header", "false")
            .option("quote", "\u0000")
            .option("mode", "FAILFAST")
            .option("enforceSchema", "true")
            .csv(path))
