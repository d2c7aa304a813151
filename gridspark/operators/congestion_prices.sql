-- Day-ahead congestion price per node and interval from 2024-01-01 00:00 local.
SELECT DISTINCT node, intervalstarttime AS ts_utc, timezone('America/Los_Angeles', intervalstarttime) AS timestamp,
       CASE WHEN CAST(congestion_price AS VARCHAR) = 'nan' THEN NULL ELSE congestion_price END AS congestion_price
FROM lmp WHERE market_run_id = 'DAM'
  AND timezone('America/Los_Angeles', intervalstarttime) >= TIMESTAMP '2024-01-01 00:00:00'
