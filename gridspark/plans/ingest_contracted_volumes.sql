-- Distinct volume rows without the two mislabelled labels; null labels kept.
SELECT timestamp AS ts_utc, timezone('America/Los_Angeles', timestamp) AS timestamp, market, period_length,
       CASE WHEN CAST(volume_mw AS VARCHAR) = 'nan' THEN NULL ELSE volume_mw END AS volume_mw
FROM (SELECT DISTINCT * FROM market_volume)
WHERE market IS NULL OR market NOT IN ('ifm nr', 'fmm nr')
