-- Monthly fleet revenue per service group and the AS share.
WITH r AS (SELECT DISTINCT timestamp, market, CASE WHEN CAST(revenue AS VARCHAR) = 'nan' THEN NULL ELSE revenue END AS revenue
           FROM market_revenue),
g AS (SELECT CAST(date_trunc('month', timezone('America/Los_Angeles', timestamp)) AS DATE) AS month, revenue,
             CASE WHEN market = 'ifm energy' THEN 'da_energy'
                  WHEN market LIKE '% energy' AND position(' ' IN market) = length(market) - 6 THEN 'rt_energy'
                  ELSE 'as' END AS grp FROM r),
m AS (SELECT month, coalesce(sum(revenue) FILTER (WHERE grp = 'da_energy'), 0) AS da,
             coalesce(sum(revenue) FILTER (WHERE grp = 'rt_energy'), 0) AS rt,
             coalesce(sum(revenue) FILTER (WHERE grp = 'as'), 0) AS a FROM g GROUP BY 1)
SELECT month, da AS da_energy, rt AS rt_energy, a AS "as", da + rt + a AS total,
       CASE WHEN da + rt + a <> 0 THEN a / (da + rt + a) END AS as_share
FROM m
