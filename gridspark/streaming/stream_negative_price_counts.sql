-- Distinct and negatively priced intervals per node, market and local day.
WITH rows AS (
    SELECT DISTINCT node, market_run_id, intervalstarttime, CASE WHEN CAST(lmp AS VARCHAR) = 'nan' THEN NULL ELSE lmp END AS lmp
    FROM lmp WHERE market_run_id IN ('DAM', 'RTM')
)
SELECT node, CASE market_run_id WHEN 'DAM' THEN 'da' ELSE 'rt' END AS market,
       CAST(timezone('America/Los_Angeles', intervalstarttime) AS DATE) AS day,
       count(*) AS n_rows, count(*) FILTER (WHERE lmp < 0) AS n_negative
FROM rows GROUP BY ALL
