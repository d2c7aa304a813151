-- Daily day-ahead congestion statistics per node.
WITH rows AS (
    SELECT DISTINCT node, intervalstarttime AS ts, CASE WHEN CAST(congestion_price AS VARCHAR) = 'nan' THEN NULL ELSE congestion_price END AS c,
           CAST(timezone('America/Los_Angeles', intervalstarttime) AS DATE) AS day
    FROM lmp WHERE market_run_id = 'DAM'
)
SELECT node, day, count(*) AS n_rows, avg(c) AS mean_congestion, min(c) AS min_congestion, max(c) AS max_congestion,
       count(*) FILTER (WHERE c > 0) AS n_positive, count(*) FILTER (WHERE c < 0) AS n_negative
FROM rows GROUP BY ALL
