-- Daily day-ahead basis of each node against the trading hub HUB_MERIDIAN-APND.
WITH rows AS (
    SELECT DISTINCT node, intervalstarttime, CASE WHEN CAST(lmp AS VARCHAR) = 'nan' THEN NULL ELSE lmp END AS lmp,
           CAST(timezone('America/Los_Angeles', intervalstarttime) AS DATE) AS day
    FROM lmp WHERE market_run_id = 'DAM'
), means AS (SELECT node, day, avg(lmp) AS m FROM rows GROUP BY ALL HAVING count(lmp) > 0)
SELECT n.node, n.day, n.m AS node_mean, h.m AS hub_mean, n.m - h.m AS basis
FROM means n JOIN means h ON h.day = n.day AND h.node = 'HUB_MERIDIAN-APND'
WHERE n.node <> 'HUB_MERIDIAN-APND'
