-- Annualised merchant revenue in $/kW/year over local 2024-01-01 00:00 .. 2025-07-01 00:00 (547 days).
WITH r AS (SELECT DISTINCT timestamp, market, CASE WHEN CAST(revenue AS VARCHAR) = 'nan' THEN NULL ELSE revenue END AS revenue FROM market_revenue),
g AS (SELECT timezone('America/Los_Angeles', timestamp) AS t, revenue,
             CASE WHEN market = 'ifm energy' THEN 'da_energy'
                  WHEN market LIKE '% energy' AND position(' ' IN market) = length(market) - 6 THEN 'rt_energy'
                  ELSE 'as' END AS grp FROM r),
p AS (SELECT t, coalesce(sum(revenue) FILTER (WHERE grp = 'da_energy'), 0) AS da,
             coalesce(sum(revenue) FILTER (WHERE grp = 'rt_energy'), 0) AS rt,
             coalesce(sum(revenue) FILTER (WHERE grp = 'as'), 0) AS a FROM g GROUP BY 1),
c AS (SELECT date, nullif(CASE WHEN CAST(mw_capacity AS VARCHAR) = 'nan' THEN NULL ELSE mw_capacity END, 0) AS cap FROM fleet_capacity),
i AS (SELECT p.t, p.da / c.cap AS da, p.rt / c.cap AS rt, p.a / c.cap AS a
      FROM p LEFT JOIN c ON CAST(p.t AS DATE) = c.date
      WHERE p.t BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2025-07-01')
SELECT (coalesce(sum(da), 0) + coalesce(sum(rt), 0) + coalesce(sum(a), 0)) * 365 / 547 / 1000 AS value FROM i
