-- Time between the latest end so far and the next start, per series.
WITH rows AS (
  SELECT 'lmp' AS dataset, node || '/' || market_run_id AS series, intervalstarttime AS a, intervalendtime AS b FROM lmp
  UNION ALL SELECT 'anc_prices', anc_region || '/' || market_run_id, intervalstarttime, intervalendtime FROM anc_prices
  UNION ALL SELECT 'renewables', trading_hub || '/' || renewable_type, intervalstarttime, intervalendtime FROM renewables
  UNION ALL SELECT 'system_load', '', interval_start_utc, interval_end_utc FROM system_load
  UNION ALL SELECT 'fuel_mix', '', interval_start_utc, interval_end_utc FROM fuel_mix),
ends AS (SELECT *, max(b) OVER (PARTITION BY dataset, series ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM rows)
SELECT dataset, series, latest AS gap_start, a AS gap_end, (epoch_us(a) - epoch_us(latest)) / 3600000000.0 AS missing_hours
FROM ends WHERE latest < a
