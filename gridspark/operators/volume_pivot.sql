-- Volume per local timestamp and label; mislabelled and null labels left out.
WITH v AS (SELECT DISTINCT * FROM market_volume)
SELECT timezone('America/Los_Angeles', timestamp) AS timestamp, market, coalesce(sum(CASE WHEN CAST(volume_mw AS VARCHAR) = 'nan' THEN NULL ELSE volume_mw END), 0) AS volume_mw
FROM v WHERE market IS NOT NULL AND market NOT IN ('ifm nr', 'fmm nr') GROUP BY ALL
