-- Reported revenue against price times volume per label and local day.
WITH p AS (SELECT timestamp AS ts, market, avg(CASE WHEN CAST(price AS VARCHAR) = 'nan' THEN NULL ELSE price END) AS price FROM (SELECT DISTINCT * FROM market_price) WHERE market IS NOT NULL GROUP BY ALL),
v AS (SELECT timestamp AS ts, market, avg(CASE WHEN CAST(volume_mw AS VARCHAR) = 'nan' THEN NULL ELSE volume_mw END) AS mw, avg(period_length) AS minutes
      FROM (SELECT DISTINCT * FROM market_volume) WHERE market IS NOT NULL GROUP BY ALL),
i AS (SELECT market, CAST(timezone('America/Los_Angeles', ts) AS DATE) AS day, sum(price * mw * minutes / 60) AS implied, count(*) AS n
      FROM p JOIN v USING (ts, market) WHERE price IS NOT NULL AND mw IS NOT NULL GROUP BY ALL),
r AS (SELECT market, CAST(timezone('America/Los_Angeles', timestamp) AS DATE) AS day, sum(revenue) AS reported
      FROM (SELECT DISTINCT timestamp, market, CASE WHEN CAST(revenue AS VARCHAR) = 'nan' THEN NULL ELSE revenue END AS revenue FROM market_revenue) WHERE market IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL)
SELECT market, day, reported, implied, coalesce(n, 0) AS n_pairs, reported - implied AS difference FROM r FULL JOIN i USING (market, day)
