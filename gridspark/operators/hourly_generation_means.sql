-- Hourly mean load, solar and wind on the local wall clock, empty hours kept.
WITH l AS (SELECT DISTINCT interval_start_utc, date_trunc('hour', strptime(substr(interval_start_local, 1, 19), '%Y-%m-%dT%H:%M:%S')) AS hour,
                  CASE WHEN CAST(load AS VARCHAR) = 'nan' THEN NULL ELSE load END AS load FROM system_load),
m AS (SELECT DISTINCT interval_start_utc, date_trunc('hour', strptime(substr(interval_start_local, 1, 19), '%Y-%m-%dT%H:%M:%S')) AS hour,
             CASE WHEN CAST(solar AS VARCHAR) = 'nan' THEN NULL ELSE solar END AS solar, CASE WHEN CAST(wind AS VARCHAR) = 'nan' THEN NULL ELSE wind END AS wind FROM fuel_mix),
lh AS (SELECT hour, avg(load) AS mean_load, count(*) AS n_load FROM l GROUP BY 1),
mh AS (SELECT hour, avg(solar) AS mean_solar, avg(wind) AS mean_wind, count(*) AS n_mix FROM m GROUP BY 1),
span AS (SELECT min(hour) AS h0, max(hour) AS h1 FROM (SELECT hour FROM lh UNION ALL SELECT hour FROM mh)),
cal AS (SELECT unnest(generate_series(h0, h1, INTERVAL 1 HOUR)) AS hour FROM span)
SELECT c.hour, lh.mean_load, mh.mean_solar, mh.mean_wind, coalesce(lh.n_load, 0) AS n_load, coalesce(mh.n_mix, 0) AS n_mix
FROM cal c LEFT JOIN lh USING (hour) LEFT JOIN mh USING (hour)
