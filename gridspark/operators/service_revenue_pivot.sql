-- Revenue per local 5-minute timestamp split into day-ahead energy, real-time energy and AS.
WITH r AS (SELECT DISTINCT timestamp, market, CASE WHEN CAST(revenue AS VARCHAR) = 'nan' THEN NULL ELSE revenue END AS revenue FROM market_revenue),
g AS (SELECT timezone('America/Los_Angeles', timestamp) AS t, revenue,
             CASE WHEN market = 'ifm energy' THEN 'da_energy'
                  WHEN market LIKE '% energy' AND position(' ' IN market) = length(market) - 6 THEN 'rt_energy'
                  ELSE 'as' END AS grp FROM r)
SELECT t AS timestamp, coalesce(sum(revenue) FILTER (WHERE grp = 'da_energy'), 0) AS da_energy,
       coalesce(sum(revenue) FILTER (WHERE grp = 'rt_energy'), 0) AS rt_energy,
       coalesce(sum(revenue) FILTER (WHERE grp = 'as'), 0) AS "as"
FROM g GROUP BY 1
