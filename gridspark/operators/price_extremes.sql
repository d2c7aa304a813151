-- Daily min and max day-ahead price per node from 2024-01-01 00:00 local, empty days kept.
WITH rows AS (
    SELECT DISTINCT node, intervalstarttime AS ts, CASE WHEN CAST(lmp AS VARCHAR) = 'nan' THEN NULL ELSE lmp END AS lmp,
           timezone('America/Los_Angeles', intervalstarttime) AS t
    FROM lmp WHERE market_run_id = 'DAM'
), daily AS (
    SELECT node, CAST(t AS DATE) AS day, min(lmp) AS daily_min, max(lmp) AS daily_max
    FROM rows WHERE t >= TIMESTAMP '2024-01-01 00:00:00' GROUP BY ALL
), bounds AS (SELECT node, min(day) AS d0, max(day) AS d1 FROM daily GROUP BY node),
cal AS (SELECT node, CAST(unnest(generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM bounds)
SELECT c.node, c.day, d.daily_min, d.daily_max FROM cal c LEFT JOIN daily d USING (node, day)
