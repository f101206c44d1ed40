"""Plain SQL statements of what the storage and ingest jobs return (DuckDB dialect)."""

from pitchside.plans.matrix_sql import CELLS, CURRENT_LABELS, ENCOUNTERS
from pitchside.plans.scorecards_sql import LATEST_BALLS

SCAN_STATS_CSV_SQL = "SELECT * FROM batting_careers"

SCAN_PAIR_COUNTS_SQL = "SELECT * FROM pair_history"

SCAN_ASSIGNMENT_TABLES_SQL = "SELECT * FROM assignment_log"

WRITE_ASSIGNMENTS_CSV_SQL = f"""WITH {CURRENT_LABELS}
SELECT player, cluster_number FROM all_labels WHERE role = 'batting'"""

SNAPSHOT_ROUNDTRIP_SQL = f"WITH {CURRENT_LABELS} SELECT player, role, cluster_number FROM all_labels"

LOAD_ASSIGNMENT_TABLES_SQL = SNAPSHOT_ROUNDTRIP_SQL

UPSERT_ASSIGNMENTS_SQL = """
WITH labelled AS (SELECT * FROM assignment_log WHERE cluster_number IS NOT NULL),
newest AS (SELECT max(written_at) AS t FROM labelled),
new_run AS (SELECT player, role, max(cluster_number) AS cluster_number
            FROM labelled WHERE written_at = (SELECT t FROM newest) GROUP BY 1, 2),
older AS (
  SELECT player, role, cluster_number FROM (
    SELECT *, row_number() OVER (PARTITION BY player, role
                                 ORDER BY written_at DESC, cluster_number DESC) AS rn
    FROM labelled WHERE written_at < (SELECT t FROM newest)) WHERE rn = 1)
SELECT * FROM new_run
UNION ALL
SELECT o.* FROM older o
WHERE NOT EXISTS (SELECT 1 FROM new_run n WHERE n.player = o.player AND n.role = o.role)"""

PACK_MATRIX_ROWS_SQL = f"""WITH {CURRENT_LABELS}, {ENCOUNTERS}, {CELLS}
SELECT CAST(bat_cluster AS VARCHAR) AS row_key,
       string_agg(concat_ws(':', r0, r1, r2, r3, r4, r5, r6, r7, dismissals, runs, balls) || ';', ''
                  ORDER BY bowl_cluster) AS value
FROM cells GROUP BY bat_cluster"""

UNPACK_MATRIX_ROWS_SQL = """
WITH pieces AS (
  SELECT export_id, row_key,
         CASE WHEN string_split(value, ';')[-1] = ''
              THEN string_split(value, ';')[1:len(string_split(value, ';')) - 1]
              ELSE string_split(value, ';') END AS cells
  FROM matrix_exports),
cells AS (
  SELECT export_id, row_key, CAST(generate_subscripts(cells, 1) - 1 AS INTEGER) AS bowl_cluster,
         unnest(cells) AS piece
  FROM pieces),
parts AS (SELECT *, string_split(piece, ':') AS p FROM cells)
SELECT export_id, CAST(row_key AS INTEGER) AS bat_cluster, bowl_cluster,
       p[1]::BIGINT AS r0, p[2]::BIGINT AS r1, p[3]::BIGINT AS r2, p[4]::BIGINT AS r3,
       p[5]::BIGINT AS r4, p[6]::BIGINT AS r5, p[7]::BIGINT AS r6, p[8]::BIGINT AS r7,
       p[9]::BIGINT AS dismissals, p[10]::BIGINT AS runs, p[11]::BIGINT AS balls
FROM parts
WHERE len(p) = 11 AND list_bool_and(list_transform(p, lambda x: regexp_full_match(x, '[0-9]+')))"""

INGEST_DELIVERIES_SQL = f"""WITH {LATEST_BALLS}
SELECT * FROM balls
WHERE innings IN (1, 2) AND seq >= 1 AND runs BETWEEN 0 AND 7 AND wicket IN (0, 1)
  AND NOT (wicket = 1 AND runs > 0) AND bowler IS NOT NULL"""


def _rate_ok(stored: str, num: str, den: str) -> str:
    expected = f"CASE WHEN {den} = 0 THEN 0.0 ELSE floor(100 * ({num})::DOUBLE / ({den})) / 100 END"
    return f"abs({stored} - ({expected})) <= 0.001"


INGEST_BATTING_CAREERS_SQL = f"""
SELECT DISTINCT nfc_normalize(trim(player)) AS player, upper(trim(team)) AS team, matches, innings,
       not_outs, runs, high_score, average, balls, strike_rate, hundreds, fifties, fours, sixes,
       catches, stumpings
FROM batting_careers
WHERE innings <= matches AND not_outs <= innings
  AND {_rate_ok('average', 'runs', 'innings - not_outs')}
  AND {_rate_ok('strike_rate', '100 * runs', 'balls')}"""

INGEST_BOWLING_CAREERS_SQL = f"""
SELECT DISTINCT nfc_normalize(trim(player)) AS player, upper(trim(team)) AS team, matches, innings,
       balls, runs, wickets, best_innings, best_match, average, economy, strike_rate, four_wickets,
       five_wickets, ten_wickets
FROM bowling_careers
WHERE innings <= matches
  AND {_rate_ok('average', 'runs', 'wickets')}
  AND {_rate_ok('economy', '6 * runs', 'balls')}
  AND {_rate_ok('strike_rate', 'balls', 'wickets')}"""
