-- One row per hour, hub and type in market time.
SELECT DISTINCT intervalstarttime AS ts_utc, timezone('America/Los_Angeles', intervalstarttime) AS timestamp,
       trading_hub, renewable_type, CASE WHEN CAST(mw AS VARCHAR) = 'nan' THEN NULL ELSE mw END AS mw
FROM renewables
