-- Each node, market and interval once, in market time.
SELECT DISTINCT node, CASE market_run_id WHEN 'DAM' THEN 'da' ELSE 'rt' END AS market, intervalstarttime AS ts_utc,
       timezone('America/Los_Angeles', intervalstarttime) AS timestamp,
       CASE WHEN CAST(lmp AS VARCHAR) = 'nan' THEN NULL ELSE lmp END AS lmp
FROM lmp WHERE market_run_id IN ('DAM', 'RTM')
