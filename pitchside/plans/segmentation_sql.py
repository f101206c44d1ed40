"""Plain SQL statements of what the segmentation jobs return (DuckDB dialect).

K-means fits have no fixed answer, so only the deterministic jobs (features,
fixed-centre assignment, profiles of stored labels) have a statement.
"""

from pitchside.plans.matrix_sql import CURRENT_LABELS

FEATURE_ROWS = """
raw_features AS (
  SELECT player, 'batting' AS role, balls, runs, average::DOUBLE AS f1, strike_rate::DOUBLE AS f2,
         balls::DOUBLE AS f3 FROM batting_careers
  UNION ALL
  SELECT player, 'bowling', balls, runs, strike_rate::DOUBLE, economy::DOUBLE, balls::DOUBLE
  FROM bowling_careers),
feature_rows AS (
  SELECT player, role, f1, f2, f3 FROM (
    SELECT *, row_number() OVER (PARTITION BY role, player
                                 ORDER BY balls DESC, runs DESC, f1 DESC, f2 DESC, f3 DESC) AS rn
    FROM raw_features) WHERE rn = 1)"""

FIXED_CENTRES = """
centres AS (
  SELECT role, CAST(rn - 1 AS INTEGER) AS label, f1 AS c1, f2 AS c2, f3 AS c3 FROM (
    SELECT *, row_number() OVER (PARTITION BY role ORDER BY player) AS rn FROM feature_rows)
  WHERE rn <= 8),
assigned AS (
  SELECT player, role, label AS cluster_number, c1, c2, c3 FROM (
    SELECT f.player, f.role, c.label, c.c1, c.c2, c.c3,
           row_number() OVER (PARTITION BY f.role, f.player
             ORDER BY (f.f1 - c.c1) ^ 2 + (f.f2 - c.c2) ^ 2 + (f.f3 - c.c3) ^ 2, c.label) AS rn
    FROM feature_rows f JOIN centres c USING (role)) WHERE rn = 1)"""

PROJECT_FEATURES_SQL = """
SELECT player, 'batting' AS role, average::DOUBLE AS f1, strike_rate::DOUBLE AS f2, balls::DOUBLE AS f3
FROM batting_careers
UNION ALL
SELECT player, 'bowling', strike_rate::DOUBLE, economy::DOUBLE, balls::DOUBLE FROM bowling_careers"""


def _rate(num: str, den: str) -> str:
    return f"CASE WHEN {den} = 0 THEN 0.0 ELSE floor(100 * ({num})::DOUBLE / ({den})) / 100 END"


STAT_FORMULA_VIOLATIONS_SQL = f"""
WITH checks AS (
  SELECT 'batting' AS source, player, 'average' AS rate, average::DOUBLE AS stored,
         {_rate('runs', 'innings - not_outs')} AS expected FROM batting_careers
  UNION ALL SELECT 'batting', player, 'strike_rate', strike_rate, {_rate('100 * runs', 'balls')}
  FROM batting_careers
  UNION ALL SELECT 'bowling', player, 'average', average, {_rate('runs', 'wickets')} FROM bowling_careers
  UNION ALL SELECT 'bowling', player, 'economy', economy, {_rate('6 * runs', 'balls')} FROM bowling_careers
  UNION ALL SELECT 'bowling', player, 'strike_rate', strike_rate, {_rate('balls', 'wickets')}
  FROM bowling_careers)
SELECT * FROM checks WHERE abs(stored - expected) > 0.001"""

ASSIGN_CLUSTERS_SQL = f"""WITH {FEATURE_ROWS}, {FIXED_CENTRES}
SELECT player, role, cluster_number FROM assigned"""

ASSIGNED_CENTER_SQL = f"""WITH {FEATURE_ROWS}, {FIXED_CENTRES}
SELECT player, role, cluster_number, printf('%.3f %.3f %.3f', c1, c2, c3) AS center FROM assigned"""

CLUSTER_PROFILES_SQL = f"""WITH {CURRENT_LABELS}, {FEATURE_ROWS},
members AS (SELECT f.*, l.cluster_number FROM feature_rows f JOIN labels l USING (player, role)),
means AS (SELECT role, cluster_number, count(*)::BIGINT AS size, avg(f1) AS f1, avg(f2) AS f2, avg(f3) AS f3
          FROM members GROUP BY 1, 2)
SELECT m.role, m.cluster_number, m.size, m.f1, m.f2, m.f3,
       sum((x.f1 - m.f1) ^ 2 + (x.f2 - m.f2) ^ 2 + (x.f3 - m.f3) ^ 2) AS cost
FROM means m JOIN members x USING (role, cluster_number)
GROUP BY m.role, m.cluster_number, m.size, m.f1, m.f2, m.f3"""
