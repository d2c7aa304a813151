-- Daily revenue per service group with the default flags (day-ahead, real-time energy, AS).
WITH r AS (SELECT DISTINCT timestamp, market, CASE WHEN CAST(revenue AS VARCHAR) = 'nan' THEN NULL ELSE revenue END AS revenue FROM market_revenue)
SELECT CAST(timezone('America/Los_Angeles', timestamp) AS DATE) AS day,
       CASE WHEN market = 'ifm energy' THEN 'da_energy'
            WHEN market LIKE '% energy' AND position(' ' IN market) = length(market) - 6 THEN 'rt_energy'
            ELSE 'as' END AS service,
       coalesce(sum(revenue), 0) AS revenue
FROM r GROUP BY ALL
