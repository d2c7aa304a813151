-- Daily energy per hub and type from hourly output.
WITH r AS (SELECT DISTINCT intervalstarttime, trading_hub, renewable_type, CASE WHEN CAST(mw AS VARCHAR) = 'nan' THEN NULL ELSE mw END AS mw FROM renewables)
SELECT trading_hub, renewable_type, CAST(timezone('America/Los_Angeles', intervalstarttime) AS DATE) AS day,
       count(*) AS n_hours, count(*) FILTER (WHERE mw IS NULL) AS n_missing, coalesce(sum(mw), 0) AS mwh
FROM r GROUP BY ALL
