"""Declared schemas of every input table. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DELIVERIES = _struct(
    ("match_id", L), ("innings", I), ("seq", I), ("batter", S), ("non_striker", S),
    ("bowler", S), ("runs", I), ("wicket", I), ("dismissal", S), ("commentary", S),
    ("recorded_at", TS))

# Career batting figures, positional: the order is the order of the scraped rows.
BATTING_CAREERS = _struct(
    ("player", S), ("team", S), ("matches", I), ("innings", I), ("not_outs", I), ("runs", I),
    ("high_score", S), ("average", D), ("balls", I), ("strike_rate", D), ("hundreds", I),
    ("fifties", I), ("fours", I), ("sixes", I), ("catches", I), ("stumpings", I))

BOWLING_CAREERS = _struct(
    ("player", S), ("team", S), ("matches", I), ("innings", I), ("balls", I), ("runs", I),
    ("wickets", I), ("best_innings", S), ("best_match", S), ("average", D), ("economy", D),
    ("strike_rate", D), ("four_wickets", I), ("five_wickets", I), ("ten_wickets", I))

FIXTURES = _struct(
    ("match_id", L), ("season", I), ("starts_at", TS), ("venue", S), ("team1", S),
    ("team2", S), ("toss", I))

LINEUP_SHEETS = _struct(
    ("sheet_id", L), ("match_id", L), ("team", S), ("submitted_at", TS), ("body", S))

OPPONENT = _struct(("bowler", S), ("counts", T.ArrayType(L)))

PAIR_HISTORY = _struct(
    ("batter", S), ("opponents", T.ArrayType(OPPONENT)), ("scraped_at", TS))

ASSIGNMENT_LOG = _struct(
    ("player", S), ("role", S), ("cluster_number", I), ("written_at", TS))

TEAMS = _struct(
    ("team_code", S), ("team_name", S), ("league", S), ("home_venue", S), ("founded", I))

MATRIX_EXPORTS = _struct(("export_id", L), ("row_key", S), ("value", S))

TABLES = {
    "deliveries": DELIVERIES,
    "batting_careers": BATTING_CAREERS,
    "bowling_careers": BOWLING_CAREERS,
    "fixtures": FIXTURES,
    "lineup_sheets": LINEUP_SHEETS,
    "pair_history": PAIR_HISTORY,
    "assignment_log": ASSIGNMENT_LOG,
    "teams": TEAMS,
    "matrix_exports": MATRIX_EXPORTS,
}

# The eleven counters of one batter-against-bowler cell, in slot order:
# balls that yielded 0..7 runs, dismissals, runs, balls.
COUNTERS = ["r0", "r1", "r2", "r3", "r4", "r5", "r6", "r7", "dismissals", "runs", "balls"]
OUTCOMES = COUNTERS[:8]
