-- Regulation price KPI, day-ahead system region, local 2024-01-01 00:00 .. 2025-07-01 00:00.
WITH a AS (SELECT DISTINCT ON (anc_region, market_run_id, intervalstarttime) * FROM anc_prices
           WHERE market_run_id = 'DAM' AND anc_region = 'AS_SYS_EXP'
             AND timezone('America/Los_Angeles', intervalstarttime) BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2025-07-01'),
m AS (SELECT avg(CASE WHEN CAST(reg_up AS VARCHAR) = 'nan' THEN NULL ELSE reg_up END) AS up, avg(CASE WHEN CAST(reg_down AS VARCHAR) = 'nan' THEN NULL ELSE reg_down END) AS down FROM a),
v AS (SELECT coalesce(sum(CASE WHEN CAST(volume_mw AS VARCHAR) = 'nan' THEN NULL ELSE volume_mw END) FILTER (WHERE market = 'ifm ru'), 0) AS wu,
             coalesce(sum(CASE WHEN CAST(volume_mw AS VARCHAR) = 'nan' THEN NULL ELSE volume_mw END) FILTER (WHERE market = 'ifm rd'), 0) AS wd
      FROM (SELECT DISTINCT * FROM market_volume)
      WHERE timezone('America/Los_Angeles', timestamp) BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2025-07-01')
SELECT CASE WHEN wu + wd <> 0 THEN (up * wu + down * wd) / (wu + wd) END AS value FROM m, v
