-- Charged and discharged energy, energy-weighted hub prices and cycles per local day.
WITH f AS (SELECT DISTINCT interval_start_utc AS ts, CASE WHEN CAST(batteries AS VARCHAR) = 'nan' THEN NULL ELSE batteries END AS mw FROM fuel_mix),
p AS (SELECT DISTINCT intervalstarttime AS ts, CASE WHEN CAST(lmp AS VARCHAR) = 'nan' THEN NULL ELSE lmp END AS lmp FROM lmp WHERE node = 'HUB_MERIDIAN-APND' AND market_run_id = 'RTM'),
r AS (SELECT CAST(timezone('America/Los_Angeles', ts) AS DATE) AS day, greatest(-mw, 0) / 12 AS c, greatest(mw, 0) / 12 AS d, lmp FROM f LEFT JOIN p USING (ts) WHERE mw IS NOT NULL)
SELECT r.day, sum(c), sum(d), sum(c * lmp) / nullif(sum(c) FILTER (lmp IS NOT NULL), 0), sum(d * lmp) / nullif(sum(d) FILTER (lmp IS NOT NULL), 0),
       sum(d) / max(CASE WHEN CASE WHEN CAST(mwh_capacity AS VARCHAR) = 'nan' THEN NULL ELSE mwh_capacity END > 0 THEN mwh_capacity END) AS cycles
FROM r LEFT JOIN fleet_capacity ON date = r.day GROUP BY r.day
