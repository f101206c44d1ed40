"""Plain SQL statements of what the scorecard jobs return (DuckDB dialect).

Tests run them over the input tables, registered as views under their own
names, and compare each job with its statement.
"""

from pitchside.plans.matrix_sql import CELLS, CURRENT_LABELS, ENCOUNTERS

# Latest version of every ball (copies share key and recorded_at).
LATEST_BALLS = """
balls AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id, innings, seq ORDER BY recorded_at DESC) AS rn
    FROM deliveries) WHERE rn = 1)"""

NUMBERED = """
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY match_id, innings ORDER BY seq) AS n,
         coalesce(sum(wicket) OVER (PARTITION BY match_id, innings ORDER BY seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS wkts_before
  FROM balls)"""

KEPT = """
cut AS (SELECT * FROM numbered WHERE n <= 120 AND wkts_before < 10),
targets AS (SELECT match_id, sum(runs) AS target FROM cut WHERE innings = 1 GROUP BY match_id),
chase AS (
  SELECT c.*, coalesce(t.target, 0) AS target,
         coalesce(sum(runs) OVER (PARTITION BY c.match_id, innings ORDER BY seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS runs_before
  FROM cut c LEFT JOIN targets t USING (match_id)),
kept AS (SELECT * FROM chase WHERE innings <> 2 OR runs_before <= target)"""

FIXTURES = """
fx_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY starts_at DESC) AS rn FROM fixtures),
fx AS (
  SELECT match_id, upper(trim(team1)) AS team1, upper(trim(team2)) AS team2, toss,
         CASE WHEN toss = 1 THEN upper(trim(team1)) ELSE upper(trim(team2)) END AS first,
         CASE WHEN toss = 1 THEN upper(trim(team2)) ELSE upper(trim(team1)) END AS second
  FROM fx_ranked WHERE rn = 1 AND toss IN (1, 2)),
sides AS (
  SELECT match_id, 1 AS innings, first AS batting_team, second AS fielding_team FROM fx
  UNION ALL SELECT match_id, 2, second, first FROM fx)"""

SHEETS = r"""
sheet_lines AS (
  SELECT sheet_id, match_id, upper(trim(team)) AS team, submitted_at,
         list_transform(string_split(regexp_replace(body, '[\r\n]+$', ''), chr(10)),
                        lambda l: regexp_replace(l, '\r$', '')) AS lines
  FROM lineup_sheets),
valid_sheets AS (
  SELECT sheet_id, match_id, team, submitted_at,
         list_transform(lines[2:12], lambda x: regexp_replace(trim(x, ' ' || chr(9)), '\s+', ' ', 'g')) AS batting,
         list_transform(lines[14:33], lambda x: regexp_replace(trim(x, ' ' || chr(9)), '\s+', ' ', 'g')) AS bowling
  FROM sheet_lines
  WHERE len(lines) = 33 AND lines[1] = 'Batting' AND lines[13] = 'Bowling'),
sheets AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id, team
                                 ORDER BY submitted_at DESC, sheet_id DESC) AS rn
    FROM valid_sheets) WHERE rn = 1)"""

INNINGS_TOTALS_SQL = f"""WITH {LATEST_BALLS}
SELECT match_id, innings, sum(runs)::BIGINT AS runs, sum(wicket)::BIGINT AS wickets,
       count(*)::BIGINT AS balls
FROM balls GROUP BY match_id, innings"""

STREAM_INNINGS_SCOREBOARD_SQL = f"""WITH {LATEST_BALLS}
SELECT match_id, innings, count(*)::BIGINT AS balls, sum(runs)::BIGINT AS runs,
       sum(wicket)::BIGINT AS wickets, max(recorded_at) AS last_recorded_at
FROM balls GROUP BY match_id, innings"""

BATTER_SCORES_SQL = f"""WITH {LATEST_BALLS}
SELECT match_id, innings, batter, sum(runs)::BIGINT AS runs, count(*)::BIGINT AS balls,
       count(*) FILTER (WHERE wicket = 0)::BIGINT AS balls_survived,
       CAST(max(CASE WHEN wicket = 1 THEN 1 ELSE 0 END) AS INTEGER) AS out
FROM balls GROUP BY match_id, innings, batter"""

NUMBER_DELIVERIES_SQL = f"""WITH {LATEST_BALLS}, {NUMBERED}
SELECT match_id, innings, seq, CAST((n - 1) // 6 + 1 AS INTEGER) AS over_no,
       CAST((n - 1) % 6 + 1 AS INTEGER) AS ball_no
FROM numbered"""

OVER_SCORES_SQL = f"""WITH {LATEST_BALLS}, {NUMBERED},
running AS (
  SELECT *, sum(runs) OVER w AS runs_so_far, sum(wicket) OVER w AS wkts_so_far
  FROM numbered
  WINDOW w AS (PARTITION BY match_id, innings ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT match_id, innings, CAST((n - 1) // 6 + 1 AS INTEGER) AS over_no,
       runs_so_far::BIGINT AS runs, wkts_so_far::BIGINT AS wickets
FROM running WHERE (n - 1) % 6 + 1 = 6 AND wkts_so_far < 10"""

FALL_OF_WICKETS_SQL = f"""WITH {LATEST_BALLS},
running AS (
  SELECT *, sum(runs) OVER w AS score, sum(wicket) OVER w AS wicket_no
  FROM balls
  WINDOW w AS (PARTITION BY match_id, innings ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT match_id, innings, wicket_no::BIGINT AS wicket_no, seq, batter, score::BIGINT AS score
FROM running WHERE wicket = 1"""

INNINGS_CUTOFF_SQL = f"""WITH {LATEST_BALLS}, {NUMBERED}
SELECT match_id, innings, seq, batter, bowler, runs, wicket
FROM numbered WHERE n <= 120 AND wkts_before < 10"""

CHASE_CUTOFF_SQL = f"""WITH {LATEST_BALLS}, {NUMBERED}, {KEPT}
SELECT match_id, innings, seq, batter, bowler, runs, wicket FROM kept"""

TOP = """
per_batter AS (
  SELECT match_id, innings, batter, sum(runs)::BIGINT AS runs, max(seq) AS last_seq
  FROM kept GROUP BY match_id, innings, batter),
top AS (
  SELECT match_id, innings, batter, runs FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id, innings
                                 ORDER BY runs DESC, last_seq ASC, batter ASC) AS rn
    FROM per_batter) WHERE rn = 1)"""

TOP_SCORER_SQL = f"""WITH {LATEST_BALLS}, {NUMBERED}, {KEPT}, {TOP}
SELECT * FROM top"""

RESULT = """
totals AS (
  SELECT match_id,
         coalesce(sum(runs) FILTER (WHERE innings = 1), 0)::BIGINT AS runs1,
         coalesce(sum(wicket) FILTER (WHERE innings = 1), 0)::BIGINT AS wickets1,
         coalesce(sum(runs) FILTER (WHERE innings = 2), 0)::BIGINT AS runs2,
         coalesce(sum(wicket) FILTER (WHERE innings = 2), 0)::BIGINT AS wickets2,
         bool_or(innings = 2) AS played2
  FROM kept GROUP BY match_id),
result AS (
  SELECT match_id, runs1, wickets1, runs2, wickets2,
         CAST(CASE WHEN played2 AND runs2 > runs1 THEN 2 WHEN played2 AND runs1 > runs2 THEN 1 END
              AS INTEGER) AS winner_innings,
         CAST(CASE WHEN played2 AND runs2 > runs1 THEN 10 - wickets2
                   WHEN played2 AND runs1 > runs2 THEN runs1 - runs2 END AS INTEGER) AS margin,
         CASE WHEN played2 AND runs2 > runs1 THEN 'wickets' WHEN played2 AND runs1 > runs2 THEN 'runs'
              WHEN played2 THEN 'tie' END AS margin_type
  FROM totals)"""

MATCH_RESULT_SQL = f"""WITH {LATEST_BALLS}, {NUMBERED}, {KEPT}, {RESULT}
SELECT * FROM result"""

MATCH_SCORECARDS_SQL = f"""WITH {LATEST_BALLS}, {NUMBERED}, {KEPT}, {TOP}, {RESULT}, {FIXTURES}
SELECT r.match_id, f.first AS batting_first, f.second AS batting_second,
       r.runs1, r.wickets1, r.runs2, r.wickets2,
       t1.batter AS top1_batter, t2.batter AS top2_batter, r.winner_innings,
       CASE WHEN r.winner_innings = 1 THEN f.first WHEN r.winner_innings = 2 THEN f.second END AS winner,
       r.margin, r.margin_type
FROM result r
LEFT JOIN top t1 ON t1.match_id = r.match_id AND t1.innings = 1
LEFT JOIN top t2 ON t2.match_id = r.match_id AND t2.innings = 2
LEFT JOIN fx f ON f.match_id = r.match_id"""

BATTING_SIDES_SQL = f"""WITH {FIXTURES}
SELECT match_id, innings, batting_team, fielding_team FROM sides"""

SCAN_LINEUPS_SQL = f"""WITH {SHEETS},
batting AS (SELECT sheet_id, match_id, team, 'batting' AS role,
                   CAST(generate_subscripts(batting, 1) AS INTEGER) AS slot, unnest(batting) AS player
            FROM valid_sheets),
bowling AS (SELECT sheet_id, match_id, team, 'bowling' AS role,
                   CAST(generate_subscripts(bowling, 1) AS INTEGER) AS slot, unnest(bowling) AS player
            FROM valid_sheets)
SELECT * FROM batting UNION ALL SELECT * FROM bowling"""

BOWLER_FOR_OVER_SQL = f"""WITH {LATEST_BALLS}, {FIXTURES}, {SHEETS},
overs AS (
  SELECT match_id, innings, CAST((seq - 1) // 6 + 1 AS INTEGER) AS over_no,
         coalesce(list_sort(list(DISTINCT bowler) FILTER (WHERE bowler IS NOT NULL)), []) AS feed_bowlers
  FROM balls GROUP BY 1, 2, 3)
SELECT o.match_id, o.innings, o.over_no, sh.bowling[least(o.over_no, 20)] AS sheet_bowler, o.feed_bowlers
FROM overs o
LEFT JOIN sides s ON s.match_id = o.match_id AND s.innings = o.innings
LEFT JOIN sheets sh ON sh.match_id = o.match_id AND sh.team = s.fielding_team"""

STRIKE_ROTATION_SQL = f"""WITH {LATEST_BALLS}, {FIXTURES}, {SHEETS},
n1 AS (
  SELECT *, row_number() OVER (PARTITION BY match_id, innings ORDER BY seq) AS n,
         coalesce(sum(CASE WHEN runs % 2 = 1 THEN 1 ELSE 0 END) OVER (
           PARTITION BY match_id, innings ORDER BY seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS odd_before,
         sum(wicket) OVER (PARTITION BY match_id, innings ORDER BY seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wkts
  FROM balls),
n2 AS (SELECT *, CAST((odd_before + (n - 1) // 6) % 2 AS INTEGER) AS side,
              CASE WHEN wicket = 1 THEN wkts END AS w FROM n1),
n3 AS (
  SELECT *, CAST(least(coalesce(
           CASE WHEN side = 0 THEN max(CASE WHEN side = 0 THEN w END) OVER p
                ELSE max(CASE WHEN side = 1 THEN w END) OVER p END + 2, side + 1), 11) AS INTEGER) AS slot
  FROM n2
  WINDOW p AS (PARTITION BY match_id, innings ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT b.match_id, b.innings, b.seq, b.side, b.slot, sh.batting[b.slot] AS sheet_batter
FROM n3 b
LEFT JOIN sides s ON s.match_id = b.match_id AND s.innings = b.innings
LEFT JOIN sheets sh ON sh.match_id = b.match_id AND sh.team = s.batting_team"""

PAIR_COUNTS = """
SELECT batter, bowler,
  count(*) FILTER (WHERE runs = 0 AND wicket = 0) AS r0, count(*) FILTER (WHERE runs = 1) AS r1,
  count(*) FILTER (WHERE runs = 2) AS r2, count(*) FILTER (WHERE runs = 3) AS r3,
  count(*) FILTER (WHERE runs = 4) AS r4, count(*) FILTER (WHERE runs = 5) AS r5,
  count(*) FILTER (WHERE runs = 6) AS r6, count(*) FILTER (WHERE runs = 7) AS r7,
  sum(wicket)::BIGINT AS dismissals, sum(runs)::BIGINT AS runs, count(*) AS balls
FROM balls WHERE bowler IS NOT NULL GROUP BY batter, bowler"""

DELIVERY_PAIR_COUNTS_SQL = f"WITH {LATEST_BALLS} {PAIR_COUNTS}"

DELIVERY_MATCHUP_MATRIX_SQL = f"""WITH {CURRENT_LABELS}, {LATEST_BALLS},
pc AS ({PAIR_COUNTS}),
observed AS (
  SELECT b.cluster_number AS bat_cluster, w.cluster_number AS bowl_cluster,
         sum(r0)::BIGINT r0, sum(r1)::BIGINT r1, sum(r2)::BIGINT r2, sum(r3)::BIGINT r3,
         sum(r4)::BIGINT r4, sum(r5)::BIGINT r5, sum(r6)::BIGINT r6, sum(r7)::BIGINT r7,
         sum(dismissals)::BIGINT dismissals, sum(runs)::BIGINT runs, sum(balls)::BIGINT balls
  FROM pc
  JOIN labels b ON b.player = pc.batter AND b.role = 'batting'
  JOIN labels w ON w.player = pc.bowler AND w.role = 'bowling'
  GROUP BY 1, 2),
grid AS (SELECT CAST(a.i AS INTEGER) AS bat_cluster, CAST(b.i AS INTEGER) AS bowl_cluster
         FROM range(8) a(i), range(8) b(i))
SELECT g.bat_cluster, g.bowl_cluster,
  coalesce(r0, 0)::BIGINT r0, coalesce(r1, 0)::BIGINT r1, coalesce(r2, 0)::BIGINT r2,
  coalesce(r3, 0)::BIGINT r3, coalesce(r4, 0)::BIGINT r4, coalesce(r5, 0)::BIGINT r5,
  coalesce(r6, 0)::BIGINT r6, coalesce(r7, 0)::BIGINT r7, coalesce(dismissals, 0)::BIGINT dismissals,
  coalesce(runs, 0)::BIGINT runs, coalesce(balls, 0)::BIGINT balls
FROM grid g LEFT JOIN observed o USING (bat_cluster, bowl_cluster)"""

DELIVERY_BATTING_FEATURES_SQL = f"""WITH {LATEST_BALLS}
SELECT batter AS player,
  CAST(coalesce(floor(100 * sum(runs) / nullif(sum(wicket), 0)), 0) AS BIGINT) AS f1,
  CAST(floor(10000 * sum(runs) / count(*)) AS BIGINT) AS f2, 100 * count(*) AS f3
FROM balls GROUP BY batter"""

DELIVERY_BOWLING_FEATURES_SQL = f"""WITH {LATEST_BALLS}
SELECT bowler AS player,
  CAST(coalesce(10 * floor(10 * count(*) / nullif(sum(wicket), 0)), 0) AS BIGINT) AS f1,
  CAST(floor(600 * sum(runs) / count(*)) AS BIGINT) AS f2, 100 * count(*) AS f3
FROM balls WHERE bowler IS NOT NULL GROUP BY bowler"""

LABELLED_BALLS = """
lballs AS (
  SELECT d.*, b.cluster_number AS bat_cluster, w.cluster_number AS bowl_cluster
  FROM balls d
  JOIN labels b ON b.player = d.batter AND b.role = 'batting'
  JOIN labels w ON w.player = d.bowler AND w.role = 'bowling')"""

SAMPLE_OUTCOMES_SQL = f"""WITH {CURRENT_LABELS}, {ENCOUNTERS}, {CELLS}, {LATEST_BALLS}, {LABELLED_BALLS},
bounds AS (
  SELECT bat_cluster, bowl_cluster,
         list_transform(range(1, 9), lambda i: list_sum(list_transform(
           [r0, r1, r2, r3, r4, r5, r6, r7][1:i],
           lambda r: CASE WHEN balls - dismissals = 0 THEN 0.125
                          ELSE r::DOUBLE / (balls - dismissals) END))) AS cdf
  FROM cells),
drawn AS (
  SELECT l.match_id, l.innings, l.seq, c.cdf,
         ('0x' || substr(md5('42:' || l.match_id || ':' || l.innings || ':' || l.seq), 1, 8))::BIGINT
           / 4294967296.0 AS u
  FROM lballs l JOIN bounds c USING (bat_cluster, bowl_cluster))
SELECT match_id, innings, seq, u,
       CAST(coalesce((SELECT min(i) FROM range(1, 8) t(i) WHERE cdf[i] < u AND u <= cdf[i + 1]), 0)
            AS INTEGER) AS outcome
FROM drawn"""

SURVIVAL_CURVE_SQL = f"""WITH {CURRENT_LABELS}, {ENCOUNTERS}, {CELLS}, {LATEST_BALLS}, {LABELLED_BALLS},
per_ball AS (
  SELECT l.batter, l.match_id, l.innings, l.seq,
         CASE WHEN c.balls = 0 THEN 0.95 ELSE 1 - c.dismissals::DOUBLE / c.balls END AS s
  FROM lballs l JOIN cells c USING (bat_cluster, bowl_cluster)),
curve AS (
  SELECT *, product(s) OVER (PARTITION BY batter ORDER BY match_id, innings, seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
  FROM per_ball)
SELECT batter, match_id, innings, seq, survival,
       survival < 0.5 AND coalesce(lag(survival) OVER (PARTITION BY batter ORDER BY match_id, innings, seq), 1) >= 0.5
         AS first_below
FROM curve"""

BATTER_CLUSTER_COUNTS_SQL = f"""WITH {CURRENT_LABELS}, {LATEST_BALLS}, pc AS ({PAIR_COUNTS})
SELECT pc.batter, w.cluster_number AS bowl_cluster,
       sum(r0)::BIGINT r0, sum(r1)::BIGINT r1, sum(r2)::BIGINT r2, sum(r3)::BIGINT r3,
       sum(r4)::BIGINT r4, sum(r5)::BIGINT r5, sum(r6)::BIGINT r6, sum(r7)::BIGINT r7,
       sum(dismissals)::BIGINT dismissals, sum(runs)::BIGINT runs, sum(balls)::BIGINT balls
FROM pc JOIN labels w ON w.player = pc.bowler AND w.role = 'bowling'
GROUP BY 1, 2"""

BOWLER_OVER_ECONOMY_SQL = f"""WITH {LATEST_BALLS}, {NUMBERED}
SELECT bowler, CAST((n - 1) // 6 + 1 AS INTEGER) AS over_no, count(*)::BIGINT AS balls,
       sum(runs)::BIGINT AS runs, sum(wicket)::BIGINT AS wickets,
       6 * sum(runs)::DOUBLE / count(*) AS economy
FROM numbered WHERE bowler IS NOT NULL GROUP BY 1, 2"""
