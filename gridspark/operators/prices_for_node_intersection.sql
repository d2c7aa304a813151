-- Day-ahead prices at nodes of the resource map that also had a negative real-time price.
WITH k AS (SELECT NODE_ID AS node FROM resource_nodes INTERSECT SELECT node FROM lmp WHERE market_run_id = 'RTM' AND lmp < 0)
SELECT DISTINCT node, intervalstarttime AS ts_utc, timezone('America/Los_Angeles', intervalstarttime) AS timestamp,
       CASE WHEN CAST(lmp AS VARCHAR) = 'nan' THEN NULL ELSE lmp END AS lmp
FROM lmp WHERE market_run_id = 'DAM' AND node IN (SELECT node FROM k WHERE node IS NOT NULL)
