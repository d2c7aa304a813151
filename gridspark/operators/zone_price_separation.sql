-- Differences between the mean prices of each two zones, per local month.
WITH z AS (SELECT zone, intervalstarttime AS ts, avg(lmp) AS price
  FROM (SELECT DISTINCT node, intervalstarttime, CASE WHEN CAST(lmp AS VARCHAR) = 'nan' THEN NULL ELSE lmp END AS lmp FROM lmp WHERE market_run_id = 'DAM') JOIN
       (SELECT DISTINCT node, zone FROM node_zones WHERE zone IS NOT NULL) USING (node)
  WHERE lmp IS NOT NULL GROUP BY ALL)
SELECT a.zone AS zone_a, b.zone AS zone_b, CAST(date_trunc('month', CAST(timezone('America/Los_Angeles', a.ts) AS DATE)) AS DATE) AS month, count(*) AS n_intervals,
       avg(a.price - b.price), avg(abs(a.price - b.price)), max(abs(a.price - b.price))
FROM z a JOIN z b ON a.ts = b.ts AND a.zone < b.zone GROUP BY 1, 2, 3
