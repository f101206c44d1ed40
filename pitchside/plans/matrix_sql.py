"""Plain SQL statements of what the matrix jobs return.

They run on DuckDB over the input tables registered as views under their
own names, and the tests compare every matrix job with its statement. They
are a second, independent statement of each result, not the way the jobs
run.
"""

# Current label per (player, role): latest written_at, then highest label.
CURRENT_LABELS = """
ranked_labels AS (
  SELECT player, role, cluster_number,
         row_number() OVER (PARTITION BY player, role
                            ORDER BY written_at DESC, cluster_number DESC) AS rn
  FROM assignment_log WHERE cluster_number IS NOT NULL),
all_labels AS (SELECT player, role, cluster_number FROM ranked_labels WHERE rn = 1),
labels AS (SELECT * FROM all_labels WHERE cluster_number BETWEEN 0 AND 7)"""

# Encounters of the nested history, exact repeated rows once.
ENCOUNTERS = """
hist AS (SELECT DISTINCT batter, opponents, scraped_at FROM pair_history),
enc AS (
  SELECT batter, CAST(o.pos AS INTEGER) AS pos, o.opp.bowler AS bowler, o.opp.counts AS counts
  FROM (SELECT batter, unnest(list_transform(opponents, lambda x, i: {'pos': i, 'opp': x})) AS o
        FROM hist))"""


def _sum_counts(alias: str = "e") -> str:
    names = ["r0", "r1", "r2", "r3", "r4", "r5", "r6", "r7", "dismissals", "runs", "balls"]
    return ", ".join(f"CAST(sum({alias}.counts[{i + 1}]) AS BIGINT) AS {n}" for i, n in enumerate(names))


COUNTER_NAMES = "r0, r1, r2, r3, r4, r5, r6, r7, dismissals, runs, balls"

# The 64 pooled cells from labels 0..7.
CELLS = f"""
observed AS (
  SELECT b.cluster_number AS bat_cluster, w.cluster_number AS bowl_cluster, {_sum_counts()}
  FROM enc e
  JOIN labels b ON b.player = e.batter AND b.role = 'batting'
  JOIN labels w ON w.player = e.bowler AND w.role = 'bowling'
  WHERE len(e.counts) >= 11
  GROUP BY 1, 2),
grid AS (SELECT CAST(a.i AS INTEGER) AS bat_cluster, CAST(b.i AS INTEGER) AS bowl_cluster
         FROM range(8) a(i), range(8) b(i)),
cells AS (
  SELECT g.bat_cluster, g.bowl_cluster,
         {", ".join(f"coalesce(o.{c}, 0)::BIGINT AS {c}" for c in COUNTER_NAMES.split(", "))}
  FROM grid g LEFT JOIN observed o USING (bat_cluster, bowl_cluster))"""

PROBABILITIES = """
probs AS (
  SELECT bat_cluster, bowl_cluster, CAST(t.i AS INTEGER) AS outcome,
         CASE WHEN balls - dismissals = 0 THEN 0.125
              ELSE [r0, r1, r2, r3, r4, r5, r6, r7][t.i + 1]::DOUBLE / (balls - dismissals) END AS p
  FROM cells, range(8) t(i)),
probs_cdf AS (
  SELECT *, sum(p) OVER (PARTITION BY bat_cluster, bowl_cluster ORDER BY outcome
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cdf
  FROM probs)"""

DEDUPE_ASSIGNMENTS_SQL = f"WITH {CURRENT_LABELS} SELECT * FROM all_labels"

CLUSTER_MEMBERS_SQL = f"""WITH {CURRENT_LABELS}
SELECT role, cluster_number, list_sort(list(DISTINCT player)) AS members,
       CAST(count(DISTINCT player) AS BIGINT) AS n_members
FROM all_labels GROUP BY role, cluster_number"""

FLATTEN_PAIR_COUNTS_SQL = f"WITH {ENCOUNTERS} SELECT batter, pos, bowler, counts FROM enc"

ATTACH_CLUSTERS_SQL = f"""WITH {CURRENT_LABELS}, {ENCOUNTERS}
SELECT e.batter, e.pos, e.bowler, b.cluster_number AS bat_cluster, w.cluster_number AS bowl_cluster
FROM enc e
JOIN all_labels b ON b.player = e.batter AND b.role = 'batting'
JOIN all_labels w ON w.player = e.bowler AND w.role = 'bowling'"""

UNMATCHED_PLAYERS_SQL = f"""WITH {CURRENT_LABELS}, {ENCOUNTERS},
named AS (SELECT batter AS player, 'batting' AS role FROM hist
          UNION SELECT bowler, 'bowling' FROM enc WHERE bowler IS NOT NULL)
SELECT n.player, n.role FROM named n
WHERE NOT EXISTS (SELECT 1 FROM labels l WHERE l.player = n.player AND l.role = n.role)"""

MATCHUP_MATRIX_SQL = f"""WITH {CURRENT_LABELS}, {ENCOUNTERS}
SELECT b.cluster_number AS bat_cluster, w.cluster_number AS bowl_cluster, {_sum_counts()}
FROM enc e
JOIN all_labels b ON b.player = e.batter AND b.role = 'batting'
JOIN all_labels w ON w.player = e.bowler AND w.role = 'bowling'
WHERE len(e.counts) >= 11
GROUP BY 1, 2"""

DENSE_MATCHUP_GRID_SQL = f"WITH {CURRENT_LABELS}, {ENCOUNTERS}, {CELLS} SELECT * FROM cells"

OUTCOME_PROBABILITIES_SQL = f"""WITH {CURRENT_LABELS}, {ENCOUNTERS}, {CELLS}, {PROBABILITIES}
SELECT bat_cluster, bowl_cluster, outcome, p FROM probs_cdf"""

OUTCOME_CDF_SQL = f"""WITH {CURRENT_LABELS}, {ENCOUNTERS}, {CELLS}, {PROBABILITIES}
SELECT bat_cluster, bowl_cluster, outcome, cdf FROM probs_cdf"""

MATCHUP_PROBABILITIES_SQL = f"""WITH {CURRENT_LABELS}, {ENCOUNTERS}, {CELLS}, {PROBABILITIES}
SELECT bat_cluster, bowl_cluster, outcome, p, cdf FROM probs_cdf"""

SURVIVAL = "CASE WHEN balls = 0 THEN 0.95 ELSE 1 - dismissals::DOUBLE / balls END"

DISMISSAL_RATE_SQL = f"""WITH {CURRENT_LABELS}, {ENCOUNTERS}, {CELLS}
SELECT bat_cluster, bowl_cluster, {SURVIVAL} AS survival FROM cells"""

CELL_EXPECTED_RUNS_SQL = f"""WITH {CURRENT_LABELS}, {ENCOUNTERS}, {CELLS}, {PROBABILITIES},
summary AS (
  SELECT c.bat_cluster, c.bowl_cluster,
         (SELECT sum(p.outcome * p.p) FROM probs p
          WHERE p.bat_cluster = c.bat_cluster AND p.bowl_cluster = c.bowl_cluster) AS expected_runs,
         {SURVIVAL} AS survival
  FROM cells c)
SELECT *, CASE WHEN survival <= 0 THEN 1 WHEN survival >= 1 THEN NULL
               ELSE CAST(floor(ln(0.5) / ln(survival)) + 1 AS INTEGER) END AS out_ball
FROM summary"""

MATCHUP_BACKOFF_SQL = f"""WITH {CURRENT_LABELS}, {ENCOUNTERS}, {CELLS},
pairs AS (SELECT DISTINCT batter, bowler FROM deliveries WHERE bowler IS NOT NULL)
SELECT p.batter, p.bowler, c.*
FROM pairs p
JOIN labels b ON b.player = p.batter AND b.role = 'batting'
JOIN labels w ON w.player = p.bowler AND w.role = 'bowling'
JOIN cells c ON c.bat_cluster = b.cluster_number AND c.bowl_cluster = w.cluster_number"""

LOOKUP_MATCHUP_CELL_SQL = f"""WITH {CURRENT_LABELS}, {ENCOUNTERS}, {CELLS},
met AS (SELECT DISTINCT b.cluster_number AS bat_cluster, w.cluster_number AS bowl_cluster
        FROM deliveries d
        JOIN labels b ON b.player = d.batter AND b.role = 'batting'
        JOIN labels w ON w.player = d.bowler AND w.role = 'bowling')
SELECT c.* FROM cells c JOIN met USING (bat_cluster, bowl_cluster)"""

LOOKUP_PLAYER_CLUSTER_SQL = f"""WITH {CURRENT_LABELS}
SELECT DISTINCT d.batter AS player, l.cluster_number
FROM deliveries d JOIN labels l ON l.player = d.batter AND l.role = 'batting'"""

CELL_CONFIDENCE_SQL = f"""WITH {CURRENT_LABELS}, {ENCOUNTERS},
counted AS (
  SELECT b.cluster_number AS bat_cluster, w.cluster_number AS bowl_cluster, e.batter, e.bowler, e.counts
  FROM enc e
  JOIN labels b ON b.player = e.batter AND b.role = 'batting'
  JOIN labels w ON w.player = e.bowler AND w.role = 'bowling'
  WHERE len(e.counts) >= 11),
support AS (
  SELECT bat_cluster, bowl_cluster, count(*) AS encounters,
         count(DISTINCT (batter, bowler)) AS pairs, sum(counts[11]) AS balls
  FROM counted GROUP BY 1, 2),
grid AS (SELECT CAST(a.i AS INTEGER) AS bat_cluster, CAST(b.i AS INTEGER) AS bowl_cluster
         FROM range(8) a(i), range(8) b(i))
SELECT g.bat_cluster, g.bowl_cluster, coalesce(encounters, 0)::BIGINT AS encounters,
       coalesce(pairs, 0)::BIGINT AS pairs, coalesce(balls, 0)::BIGINT AS balls
FROM grid g LEFT JOIN support s USING (bat_cluster, bowl_cluster)"""
