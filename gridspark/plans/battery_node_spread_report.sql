-- Monthly mean day-ahead TB4 spread at each battery's pricing nodes.
WITH b AS (SELECT DISTINCT RESOURCE_ID FROM master_list
           WHERE RESOURCE_AGG_TYPE = 'N' AND ENERGY_SOURCE = 'LESR' AND COD IS NOT NULL),
pairs AS (SELECT DISTINCT RESOURCE_ID, NODE_ID FROM resource_nodes
          WHERE NODE_ID IS NOT NULL AND RESOURCE_ID IN (SELECT RESOURCE_ID FROM b)),
rows AS (
    SELECT DISTINCT node, intervalstarttime AS ts, CASE WHEN CAST(lmp AS VARCHAR) = 'nan' THEN NULL ELSE lmp END AS lmp,
           CAST(timezone('America/Los_Angeles', intervalstarttime) AS DATE) AS day
    FROM lmp WHERE market_run_id = 'DAM' AND node IN (SELECT NODE_ID FROM pairs)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY node, day ORDER BY lmp DESC NULLS LAST) AS r_desc,
              row_number() OVER (PARTITION BY node, day ORDER BY lmp ASC NULLS LAST) AS r_asc FROM rows
), daily AS (
    SELECT node, day, CASE WHEN count(lmp) < count(*) THEN NULL WHEN count(*) <= 4 THEN 0.0
                           ELSE sum(CASE WHEN r_desc <= 4 THEN lmp END) - sum(CASE WHEN r_asc <= 4 THEN lmp END) END AS spread
    FROM ranked GROUP BY ALL
), bounds AS (SELECT node, min(day) AS d0, max(day) AS d1 FROM daily GROUP BY node),
cal AS (SELECT node, CAST(unnest(generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
filled AS (SELECT c.node, c.day, CASE WHEN d.node IS NULL THEN 0.0 ELSE d.spread END AS spread
           FROM cal c LEFT JOIN daily d USING (node, day)),
monthly AS (SELECT node, CAST(date_trunc('month', day) AS DATE) AS month, avg(spread) AS mean_spread, count(spread) AS n_days
            FROM filled WHERE spread IS NOT NULL GROUP BY ALL)
SELECT p.RESOURCE_ID, p.NODE_ID, m.month, m.mean_spread, m.n_days FROM pairs p JOIN monthly m ON m.node = p.NODE_ID
