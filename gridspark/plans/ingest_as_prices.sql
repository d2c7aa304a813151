-- Curated AS prices: one row per region, market and interval.
SELECT DISTINCT anc_region, CASE market_run_id WHEN 'DAM' THEN 'da' ELSE 'rt' END AS market,
       intervalstarttime AS ts_utc, timezone('America/Los_Angeles', intervalstarttime) AS timestamp,
       CASE WHEN CAST(reg_up AS VARCHAR) = 'nan' THEN NULL ELSE reg_up END AS reg_up, CASE WHEN CAST(reg_down AS VARCHAR) = 'nan' THEN NULL ELSE reg_down END AS reg_down,
       CASE WHEN CAST(spin AS VARCHAR) = 'nan' THEN NULL ELSE spin END AS spin, CASE WHEN CAST(non_spin AS VARCHAR) = 'nan' THEN NULL ELSE non_spin END AS non_spin
FROM anc_prices WHERE market_run_id IN ('DAM', 'RTM')
