"""Text normalisation for names and team codes."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc_strip(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()),
                     na_action="ignore")


def is_ascii(name: Column) -> Column:
    return ~name.rlike(r"[^\x00-\x7F]")


def trim_space(name: Column) -> Column:
    return F.regexp_replace(name, r"^\s+|\s+$", "")


def normalise_name(name: Column) -> Column:
    """Trim white space and compose to Unicode NFC (Python for every row)."""
    return F.when(is_ascii(name), trim_space(name)).otherwise(_nfc_strip(name))


def normalise_names(df: DataFrame, column: str) -> DataFrame:
    """``normalise_name`` on ``column``, sending only non-ASCII rows to Python.

    Spark SQL has no Unicode normalisation, so composing to NFC needs a
    vectorised (Arrow batch) Python helper. ASCII text is already in NFC, so
    those rows are only trimmed on the JVM side; the two parts are unioned,
    which keeps every row.
    """
    name = F.col(column)
    plain = df.where(is_ascii(name)).withColumn(column, trim_space(name))
    other = df.where(~is_ascii(name) | name.isNull()).withColumn(column, _nfc_strip(name))
    return plain.unionByName(other)


@F.pandas_udf(T.StringType())
def _nfc(names: pd.Series) -> pd.Series:
    return names.map(lambda s: unicodedata.normalize("NFC", s), na_action="ignore")


def compose_names(df: DataFrame, column: str, into: str) -> DataFrame:
    """Add ``column`` in Unicode NFC as ``into``; only non-ASCII rows go to Python."""
    name = F.col(column)
    return (df.where(is_ascii(name)).withColumn(into, name)
            .unionByName(df.where(~is_ascii(name)).withColumn(into, _nfc(name))))


def collapse_spaces(name: Column) -> Column:
    """Trimmed, and every inner run of Unicode white space as one space."""
    return F.trim(F.regexp_replace(name, r"\p{IsWhite_Space}+", " "))


def team_code(code: Column) -> Column:
    """Trimmed, upper-cased team code."""
    return F.upper(F.trim(code))
