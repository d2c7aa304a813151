-- Longest run of consecutive negative day-ahead prices per node and local day (gaps and islands).
WITH rows AS (
    SELECT DISTINCT node, intervalstarttime AS ts, CASE WHEN CAST(lmp AS VARCHAR) = 'nan' THEN NULL ELSE lmp END AS lmp,
           CAST(timezone('America/Los_Angeles', intervalstarttime) AS DATE) AS day
    FROM lmp WHERE market_run_id = 'DAM'
), flagged AS (
    SELECT *, coalesce(lmp < 0, false) AS neg,
           sum(CASE WHEN coalesce(lmp < 0, false) THEN 0 ELSE 1 END)
               OVER (PARTITION BY node, day ORDER BY ts ROWS UNBOUNDED PRECEDING) AS island
    FROM rows
), runs AS (
    SELECT node, day, island, count(*) FILTER (WHERE neg) AS run FROM flagged GROUP BY ALL
), daily AS (SELECT node, day, max(run) AS longest_run FROM runs GROUP BY ALL),
bounds AS (SELECT node, min(day) AS d0, max(day) AS d1 FROM daily GROUP BY node),
cal AS (SELECT node, CAST(unnest(generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM bounds)
SELECT c.node, c.day, coalesce(d.longest_run, 0) AS longest_run FROM cal c LEFT JOIN daily d USING (node, day)
