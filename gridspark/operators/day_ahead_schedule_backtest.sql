-- Real-time spread of the hours that day-ahead prices choose, and the best one, per node and local month.
WITH p AS (SELECT DISTINCT node, market_run_id AS run, intervalstarttime AS ts, CASE WHEN CAST(lmp AS VARCHAR) = 'nan' THEN NULL ELSE lmp END AS lmp FROM lmp),
rt AS (SELECT node, date_trunc('hour', ts) AS ts, avg(lmp) AS rt FROM p WHERE run = 'RTM' AND lmp IS NOT NULL GROUP BY ALL),
h AS (SELECT node, ts, CAST(timezone('America/Los_Angeles', ts) AS DATE) AS day, lmp AS da, rt FROM p JOIN rt USING (node, ts) WHERE run = 'DAM' AND lmp IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY node, day ORDER BY da, ts) AS i, row_number() OVER (PARTITION BY node, day ORDER BY rt) AS j,
             count(*) OVER (PARTITION BY node, day) AS n FROM h),
d AS (SELECT node, day, sum(CASE WHEN i > n - 4 THEN rt WHEN i <= 4 THEN -rt END) AS planned, sum(CASE WHEN j > n - 4 THEN rt WHEN j <= 4 THEN -rt END) AS best
      FROM o WHERE n >= 8 GROUP BY ALL)
SELECT node, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n_days, avg(planned) AS planned_spread, avg(best) AS best_spread,
       avg(planned) / nullif(avg(best), 0) AS capture_rate
FROM d GROUP BY 1, 2
