-- One load row per UTC start; local wall clock from the text, offset dropped.
SELECT DISTINCT interval_start_utc AS ts_utc,
       strptime(substr(interval_start_local, 1, 19), '%Y-%m-%dT%H:%M:%S') AS timestamp,
       CASE WHEN CAST(load AS VARCHAR) = 'nan' THEN NULL ELSE load END AS load
FROM system_load
