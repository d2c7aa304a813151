-- Energy revenue per megawatt against the mean spread at battery nodes, per local month.
WITH prices AS (SELECT DISTINCT node, intervalstarttime AS ts, CAST(timezone('America/Los_Angeles', intervalstarttime) AS DATE) AS day, CASE WHEN CAST(lmp AS VARCHAR) = 'nan' THEN NULL ELSE lmp END AS lmp FROM lmp WHERE market_run_id = 'DAM'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY node, day ORDER BY lmp) AS low, row_number() OVER (PARTITION BY node, day ORDER BY lmp DESC) AS high FROM prices),
spreads AS (SELECT node, day, CASE WHEN count(lmp) < count(*) THEN NULL WHEN count(*) <= 4 THEN 0.0
                   ELSE sum(lmp) FILTER (high <= 4) - sum(lmp) FILTER (low <= 4) END AS spread FROM ranked GROUP BY node, day),
available AS (SELECT day, avg(spread) AS available FROM spreads WHERE spread IS NOT NULL AND node IN (SELECT DISTINCT n.NODE_ID AS node FROM resource_nodes n
         WHERE n.NODE_ID IS NOT NULL AND n.RESOURCE_ID IN (SELECT RESOURCE_ID FROM master_list WHERE RESOURCE_AGG_TYPE = 'N' AND ENERGY_SOURCE = 'LESR' AND COD IS NOT NULL)) GROUP BY day),
r AS (SELECT CAST(timezone('America/Los_Angeles', timestamp) AS DATE) AS day, sum(revenue) AS revenue FROM (SELECT DISTINCT timestamp, market, CASE WHEN CAST(revenue AS VARCHAR) = 'nan' THEN NULL ELSE revenue END AS revenue FROM market_revenue)
      WHERE instr(market, ' ') > 0 AND substr(market, instr(market, ' ') + 1) = 'energy' GROUP BY 1),
days AS (SELECT day, revenue / mw_capacity AS earned, available FROM r JOIN fleet_capacity ON date = day JOIN available USING (day)
         WHERE revenue IS NOT NULL AND CASE WHEN CAST(mw_capacity AS VARCHAR) = 'nan' THEN NULL ELSE mw_capacity END > 0)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n_days, sum(earned) AS earned, sum(available) AS available,
       CASE WHEN sum(available) <> 0 THEN sum(earned) / sum(available) END AS capture_rate
FROM days GROUP BY 1
