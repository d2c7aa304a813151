-- Hourly real-time mean minus day-ahead price per node, by UTC hour.
WITH d AS (
    SELECT DISTINCT node, intervalstarttime AS h, CASE WHEN CAST(lmp AS VARCHAR) = 'nan' THEN NULL ELSE lmp END AS da_lmp
    FROM lmp WHERE market_run_id = 'DAM'
), r AS (
    SELECT DISTINCT node, intervalstarttime AS ts, CASE WHEN CAST(lmp AS VARCHAR) = 'nan' THEN NULL ELSE lmp END AS lmp
    FROM lmp WHERE market_run_id = 'RTM'
), rh AS (
    SELECT node, date_trunc('hour', ts) AS h, avg(lmp) AS rt_mean, count(lmp) AS n_rt FROM r GROUP BY ALL
)
SELECT d.node, d.h AS hour_utc, timezone('America/Los_Angeles', d.h) AS timestamp, d.da_lmp, rh.rt_mean, rh.n_rt,
       rh.rt_mean - d.da_lmp AS difference
FROM d JOIN rh ON d.node = rh.node AND d.h = rh.h
WHERE d.da_lmp IS NOT NULL AND rh.n_rt > 0
