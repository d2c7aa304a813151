-- Revenue waterfall: reference 2024-01-01..2024-11-03, current 2024-11-03..2025-07-01, RUC energy left out.
WITH r AS (SELECT DISTINCT timestamp, market, CASE WHEN CAST(revenue AS VARCHAR) = 'nan' THEN NULL ELSE revenue END AS revenue FROM market_revenue),
c0 AS (SELECT timezone('America/Los_Angeles', timestamp) AS t, revenue,
              CASE WHEN position(' ' IN market) = 0 THEN ''
                   WHEN substr(market, position(' ' IN market) + 1) = 'energy' THEN substr(market, 1, position(' ' IN market) - 1) || '_energy'
                   ELSE substr(market, position(' ' IN market) + 1) END AS code FROM r),
cells AS (SELECT t, code, coalesce(sum(revenue), 0) AS v FROM c0 WHERE code <> 'ruc_energy' GROUP BY ALL),
cap AS (SELECT date, nullif(CASE WHEN CAST(mw_capacity AS VARCHAR) = 'nan' THEN NULL ELSE mw_capacity END, 0) AS cap FROM fleet_capacity),
idx AS (SELECT t, code, v / cap.cap AS v FROM cells LEFT JOIN cap ON CAST(t AS DATE) = cap.date),
sums AS (SELECT code,
                sum(v) FILTER (WHERE t BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-11-03') AS ref,
                sum(v) FILTER (WHERE t BETWEEN TIMESTAMP '2024-11-03' AND TIMESTAMP '2025-07-01') AS curr
         FROM idx GROUP BY code),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS position, code, coalesce(ref, 0) AS ref,
                  coalesce(curr, 0) - coalesce(ref, 0) AS delta FROM sums)
SELECT 0 AS position, 'Jan 01, 2024 to Nov 03, 2024' AS label, (SELECT coalesce(sum(ref), 0) FROM ranked) AS value
UNION ALL
SELECT position, array_to_string(list_transform(string_split_regex(code, '[\s;.\-_]'), lambda x:
    CASE x WHEN 'ifm' THEN 'Integrated Forward Market' WHEN 'fmm' THEN '15-Minute Market'
           WHEN 'rtd' THEN 'Real-Time Dispatch' WHEN 'ruc' THEN 'Residual Unit Commitment'
           WHEN 'energy' THEN 'Energy' WHEN 'sr' THEN 'Spinning Reserve' WHEN 'nsr' THEN 'Non-Spinning Reserve'
           WHEN 'rd' THEN 'Regulation Down' WHEN 'ru' THEN 'Regulation Up' ELSE x END), ' ') AS label, delta AS value FROM ranked
UNION ALL
SELECT CAST((SELECT count(*) FROM ranked) + 1 AS INTEGER), 'Nov 03, 2024 to Jul 01, 2025', NULL
