-- Net load per interval present in both streams.
WITH l AS (SELECT DISTINCT interval_start_utc, interval_start_local, CASE WHEN CAST(load AS VARCHAR) = 'nan' THEN NULL ELSE load END AS load FROM system_load),
m AS (SELECT DISTINCT interval_start_utc, CASE WHEN CAST(solar AS VARCHAR) = 'nan' THEN NULL ELSE solar END AS solar, CASE WHEN CAST(wind AS VARCHAR) = 'nan' THEN NULL ELSE wind END AS wind FROM fuel_mix)
SELECT l.interval_start_utc AS ts_utc, strptime(substr(l.interval_start_local, 1, 19), '%Y-%m-%dT%H:%M:%S') AS timestamp,
       l.load - (coalesce(m.solar, 0) + coalesce(m.wind, 0)) AS net_load
FROM l JOIN m USING (interval_start_utc)
