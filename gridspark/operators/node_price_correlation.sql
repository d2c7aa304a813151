-- Correlation of battery nodes' daily spreads with the trading hub's, per local month.
WITH prices AS (SELECT DISTINCT node, intervalstarttime AS ts, CAST(timezone('America/Los_Angeles', intervalstarttime) AS DATE) AS day, CASE WHEN CAST(lmp AS VARCHAR) = 'nan' THEN NULL ELSE lmp END AS lmp FROM lmp WHERE market_run_id = 'DAM'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY node, day ORDER BY lmp) AS low, row_number() OVER (PARTITION BY node, day ORDER BY lmp DESC) AS high FROM prices),
spreads AS (SELECT node, day, CASE WHEN count(lmp) < count(*) THEN NULL WHEN count(*) <= 4 THEN 0.0
                   ELSE sum(lmp) FILTER (high <= 4) - sum(lmp) FILTER (low <= 4) END AS spread FROM ranked GROUP BY node, day),
days AS (SELECT s.node, date_trunc('month', day) AS month, s.spread AS x, h.spread AS y
         FROM spreads s JOIN spreads h USING (day)
         WHERE h.node = 'HUB_MERIDIAN-APND' AND s.spread IS NOT NULL AND h.spread IS NOT NULL
           AND s.node IN (SELECT DISTINCT n.NODE_ID AS node FROM resource_nodes n
         WHERE n.NODE_ID IS NOT NULL AND n.RESOURCE_ID IN (SELECT RESOURCE_ID FROM master_list WHERE RESOURCE_AGG_TYPE = 'N' AND ENERGY_SOURCE = 'LESR' AND COD IS NOT NULL)))
SELECT node, CAST(month AS DATE) AS month, count(*) AS n_days, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM days GROUP BY node, month
