-- Distinct nodes with a negative real-time price per local day (0 for days without one).
SELECT CAST(timezone('America/Los_Angeles', intervalstarttime) AS DATE) AS day,
       count(DISTINCT node) FILTER (WHERE lmp < 0 AND CAST(lmp AS VARCHAR) <> 'nan') AS n_nodes_negative
FROM lmp WHERE market_run_id = 'RTM' GROUP BY 1
