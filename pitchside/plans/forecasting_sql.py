"""Plain SQL statements of what the forecast jobs return (DuckDB dialect)."""

from pitchside.plans.matrix_sql import CELLS, CURRENT_LABELS, ENCOUNTERS, SURVIVAL
from pitchside.plans.scorecards_sql import (FIXTURES, KEPT, LATEST_BALLS, NUMBERED, RESULT,
                                            SHEETS, TOP)

# Expected runs per ball, summed over outcomes in order 0..7.
EXPECTED_RUNS = " + ".join(
    f"{i} * (CASE WHEN balls - dismissals = 0 THEN 0.125 ELSE r{i}::DOUBLE / (balls - dismissals) END)"
    for i in range(8))

PAIRINGS = f"""
cell_summary AS (
  SELECT bat_cluster, bowl_cluster, {SURVIVAL} AS survival, 0.0 + {EXPECTED_RUNS} AS expected_runs
  FROM cells),
side_sheets AS (
  SELECT s.match_id, s.innings, s.batting_team, s.fielding_team, b.batting, w.bowling
  FROM sides s
  JOIN sheets b ON b.match_id = s.match_id AND b.team = s.batting_team
  JOIN sheets w ON w.match_id = s.match_id AND w.team = s.fielding_team),
pairings AS (
  SELECT match_id, innings, batting_team, CAST(sl.i AS INTEGER) AS slot, CAST(ov.i AS INTEGER) AS over_no,
         batting[sl.i] AS batter, bowling[ov.i] AS bowler
  FROM side_sheets, range(1, 12) sl(i), range(1, 21) ov(i)),
fm AS (
  SELECT p.*, b.cluster_number AS bat_cluster, w.cluster_number AS bowl_cluster,
         c.survival, c.expected_runs
  FROM pairings p
  LEFT JOIN labels b ON b.player = p.batter AND b.role = 'batting'
  LEFT JOIN labels w ON w.player = p.bowler AND w.role = 'bowling'
  LEFT JOIN cell_summary c ON c.bat_cluster = b.cluster_number AND c.bowl_cluster = w.cluster_number)"""

SIDE_RUNS = """
per_slot AS (
  SELECT match_id, innings, slot, avg(survival) AS s, avg(expected_runs) AS m
  FROM fm WHERE slot <= 10 AND survival IS NOT NULL GROUP BY 1, 2, 3),
slot_n AS (
  SELECT *, CASE WHEN s <= 0 THEN 1 WHEN s >= 1 THEN 121
                 ELSE CAST(floor(ln(0.5) / ln(s)) + 1 AS INTEGER) END AS n
  FROM per_slot),
slot_scored AS (
  SELECT *, greatest(0, least(n - 1, 120 - coalesce(sum(n) OVER (
              PARTITION BY match_id, innings ORDER BY slot
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS scoring
  FROM slot_n),
side_agg AS (
  SELECT match_id, innings, count(*) AS slots_used, sum(scoring * m) AS raw_runs
  FROM slot_scored GROUP BY 1, 2),
side_runs AS (
  SELECT s.match_id, s.innings, s.batting_team, CAST(coalesce(a.slots_used, 0) AS INTEGER) AS slots_used,
         round(coalesce(a.raw_runs, 0.0), 6) AS expected_runs
  FROM side_sheets s LEFT JOIN side_agg a USING (match_id, innings)),
forecasts AS (
  SELECT f.match_id, f.team1, f.team2,
         CASE WHEN f.toss = 1 THEN r1.expected_runs ELSE r2.expected_runs END AS team1_runs,
         CASE WHEN f.toss = 1 THEN r2.expected_runs ELSE r1.expected_runs END AS team2_runs
  FROM fx f
  JOIN side_runs r1 ON r1.match_id = f.match_id AND r1.innings = 1
  JOIN side_runs r2 ON r2.match_id = f.match_id AND r2.innings = 2),
forecast_winners AS (
  SELECT *, CASE WHEN team1_runs > team2_runs THEN team1 WHEN team2_runs > team1_runs THEN team2 END
              AS predicted_winner
  FROM forecasts)"""

BASE = f"{CURRENT_LABELS}, {ENCOUNTERS}, {CELLS}, {FIXTURES}, {SHEETS}, {PAIRINGS}"

FIXTURE_MATCHUPS_SQL = f"""WITH {BASE}
SELECT match_id, innings, slot, over_no, batter, bowler, bat_cluster, bowl_cluster, survival, expected_runs
FROM fm"""

COLD_START_PAIRS_SQL = f"""WITH {BASE},
met AS (SELECT DISTINCT batter, bowler FROM enc),
set_up AS (SELECT batter, bowler, count(DISTINCT match_id) AS fixtures FROM fm GROUP BY 1, 2)
SELECT s.batter, s.bowler, b.cluster_number AS bat_cluster, w.cluster_number AS bowl_cluster, s.fixtures
FROM set_up s
LEFT JOIN labels b ON b.player = s.batter AND b.role = 'batting'
LEFT JOIN labels w ON w.player = s.bowler AND w.role = 'bowling'
WHERE NOT EXISTS (SELECT 1 FROM met m WHERE m.batter = s.batter AND m.bowler = s.bowler)"""

LINEUP_FORECAST_SQL = f"""WITH {BASE}, {SIDE_RUNS}
SELECT match_id, innings, batting_team, slots_used, expected_runs FROM side_runs"""

FORECAST_FIXTURES_SQL = f"""WITH {BASE}, {SIDE_RUNS}
SELECT match_id, team1, team2, team1_runs, team2_runs, predicted_winner FROM forecast_winners"""

FORECAST_ACCURACY_SQL = f"""WITH {BASE}, {SIDE_RUNS}, {LATEST_BALLS}, {NUMBERED}, {KEPT}, {TOP}, {RESULT},
actual AS (
  SELECT r.match_id,
         CASE WHEN r.winner_innings = 1 THEN f.first WHEN r.winner_innings = 2 THEN f.second END AS winner
  FROM result r JOIN fx f USING (match_id)),
both_known AS (
  SELECT fw.predicted_winner, a.winner FROM forecast_winners fw JOIN actual a USING (match_id)
  WHERE fw.predicted_winner IS NOT NULL AND a.winner IS NOT NULL)
SELECT count(*)::BIGINT AS matches, count(*) FILTER (WHERE predicted_winner = winner)::BIGINT AS correct,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE predicted_winner = winner))::DOUBLE / count(*) END AS accuracy
FROM both_known"""

FORECAST_ACCURACY_BY_SEASON_SQL = f"""WITH {BASE}, {SIDE_RUNS}, {LATEST_BALLS}, {NUMBERED}, {KEPT}, {TOP}, {RESULT},
actual AS (
  SELECT r.match_id,
         CASE WHEN r.winner_innings = 1 THEN f.first WHEN r.winner_innings = 2 THEN f.second END AS winner
  FROM result r JOIN fx f USING (match_id)),
seasons AS (
  SELECT match_id, season FROM (
    SELECT match_id, season, row_number() OVER (PARTITION BY match_id ORDER BY starts_at DESC) AS rn
    FROM fixtures) WHERE rn = 1),
both_known AS (
  SELECT s.season, fw.predicted_winner, a.winner
  FROM forecast_winners fw JOIN actual a USING (match_id) JOIN seasons s USING (match_id)
  WHERE fw.predicted_winner IS NOT NULL AND a.winner IS NOT NULL)
SELECT season, count(*)::BIGINT AS matches,
       count(*) FILTER (WHERE predicted_winner = winner)::BIGINT AS correct,
       (count(*) FILTER (WHERE predicted_winner = winner))::DOUBLE / count(*) AS accuracy
FROM both_known GROUP BY season"""
