-- Daily mean AS prices per region and market.
WITH a AS (SELECT DISTINCT ON (anc_region, market_run_id, intervalstarttime) * FROM anc_prices
           WHERE market_run_id IN ('DAM', 'RTM'))
SELECT anc_region, CASE market_run_id WHEN 'DAM' THEN 'da' ELSE 'rt' END AS market,
       CAST(timezone('America/Los_Angeles', intervalstarttime) AS DATE) AS day, count(*) AS n_rows,
       avg(CASE WHEN CAST(reg_up AS VARCHAR) = 'nan' THEN NULL ELSE reg_up END) AS mean_reg_up, avg(CASE WHEN CAST(reg_down AS VARCHAR) = 'nan' THEN NULL ELSE reg_down END) AS mean_reg_down,
       avg(CASE WHEN CAST(spin AS VARCHAR) = 'nan' THEN NULL ELSE spin END) AS mean_spin, avg(CASE WHEN CAST(non_spin AS VARCHAR) = 'nan' THEN NULL ELSE non_spin END) AS mean_non_spin
FROM a GROUP BY ALL
