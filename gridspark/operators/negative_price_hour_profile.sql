-- Share of negative day-ahead prices per node, local month and hour of day.
WITH rows AS (
    SELECT DISTINCT node, intervalstarttime AS ts, CASE WHEN CAST(lmp AS VARCHAR) = 'nan' THEN NULL ELSE lmp END AS lmp,
           timezone('America/Los_Angeles', intervalstarttime) AS t
    FROM lmp WHERE market_run_id = 'DAM'
)
SELECT node, CAST(date_trunc('month', t) AS DATE) AS month, CAST(hour(t) AS INTEGER) AS hour,
       count(lmp) AS n_priced, count(*) FILTER (WHERE lmp < 0) AS n_negative,
       count(*) FILTER (WHERE lmp < 0) / count(lmp) AS share_negative
FROM rows GROUP BY ALL HAVING count(lmp) > 0
