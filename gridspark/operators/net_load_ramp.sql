-- Largest three-hour rise in net load per local day, with its UTC start (earliest on ties).
WITH l AS (SELECT DISTINCT interval_start_utc, interval_start_local,
                  CASE WHEN CAST(load AS VARCHAR) = 'nan' THEN NULL ELSE load END AS load FROM system_load),
m AS (SELECT DISTINCT interval_start_utc, CASE WHEN CAST(solar AS VARCHAR) = 'nan' THEN NULL ELSE solar END AS solar,
             CASE WHEN CAST(wind AS VARCHAR) = 'nan' THEN NULL ELSE wind END AS wind FROM fuel_mix),
n AS (SELECT l.interval_start_utc AS u, CAST(strptime(substr(l.interval_start_local, 1, 19), '%Y-%m-%dT%H:%M:%S') AS DATE) AS day,
             l.load - (coalesce(m.solar, 0) + coalesce(m.wind, 0)) AS net
      FROM l JOIN m USING (interval_start_utc) WHERE l.load IS NOT NULL),
r AS (SELECT a.day, a.u, b.net - a.net AS rise FROM n a JOIN n b ON b.u = a.u + INTERVAL 3 HOUR)
SELECT day, max(rise) AS max_rise, arg_min(u, (-rise, u)) AS ramp_start FROM r GROUP BY day
