"""Team sheets: a text body per sheet with the batting order and the bowler of each over.

Layout of a sheet body: line 1 ``Batting``, lines 2-12 the batting order,
line 13 ``Bowling``, lines 14-33 the bowler of overs 1-20. Parsing is all
built-in string and array expressions, one sheet per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATTERS = 11
OVERS = 20
SHEET_LINES = 1 + BATTERS + 1 + OVERS


def clean_name(name: Column) -> Column:
    """Trim a name and collapse inner runs of white space to one space; case kept."""
    return F.regexp_replace(F.regexp_replace(name, r"^\s+|\s+$", ""), r"\s+", " ")


def sheet_lines(body: Column) -> Column:
    """Lines of a body: split on line feeds, a closing carriage return dropped,
    empty lines at the end ignored."""
    trimmed_end = F.regexp_replace(body, r"[\r\n]+$", "")
    return F.transform(F.split(trimmed_end, "\n"), lambda line: F.regexp_replace(line, r"\r$", ""))


def parse_sheets(sheets: DataFrame) -> DataFrame:
    """One row per sheet with ``valid``, ``batting`` (11 names) and ``bowling`` (20 names).

    A sheet is valid with exactly 33 lines, ``Batting`` on line 1 and
    ``Bowling`` on line 13. Team codes are trimmed and upper-cased.
    """
    lines = sheet_lines(F.col("body"))
    parsed = sheets.select("sheet_id", "match_id", F.upper(F.trim("team")).alias("team"),
                           "submitted_at", lines.alias("lines"))
    valid = ((F.size("lines") == SHEET_LINES)
             & (F.get("lines", 0) == "Batting") & (F.get("lines", BATTERS + 1) == "Bowling"))
    return parsed.select(
        "sheet_id", "match_id", "team", "submitted_at",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.when(valid, F.transform(F.slice("lines", 2, BATTERS), clean_name)).alias("batting"),
        F.when(valid, F.transform(F.slice("lines", BATTERS + 3, OVERS), clean_name)).alias("bowling"),
        F.size("lines").alias("n_lines"))


def invalid_sheets(parsed: DataFrame) -> DataFrame:
    """Sheets that break the layout, with the reason."""
    lines_ok = F.col("n_lines") == SHEET_LINES
    reason = F.when(~lines_ok, F.concat(F.lit("expected 33 lines, found "),
                                         F.col("n_lines").cast("string"))) \
        .otherwise(F.lit("missing Batting or Bowling header"))
    return (parsed.where(~F.col("valid"))
            .select("sheet_id", "match_id", "team", "submitted_at", reason.alias("reason")))


def sheet_rows(parsed: DataFrame) -> DataFrame:
    """Long form of the valid sheets: ``sheet_id, match_id, team, role, slot, player``."""
    valid = parsed.where("valid")
    batting = valid.select("sheet_id", "match_id", "team", F.lit("batting").alias("role"),
                           F.posexplode("batting").alias("pos", "player"))
    bowling = valid.select("sheet_id", "match_id", "team", F.lit("bowling").alias("role"),
                           F.posexplode("bowling").alias("pos", "player"))
    return (batting.unionByName(bowling)
            .select("sheet_id", "match_id", "team", "role",
                    (F.col("pos") + 1).cast("int").alias("slot"), "player"))


def current_sheets(parsed: DataFrame) -> DataFrame:
    """The sheet in force per ``(match_id, team)``: the latest valid submission,
    ties to the higher ``sheet_id``."""
    latest = (parsed.where("valid").groupBy("match_id", "team")
              .agg(F.max(F.struct("submitted_at", "sheet_id", "batting", "bowling")).alias("s")))
    return latest.select("match_id", "team", "s.sheet_id", "s.batting", "s.bowling")
