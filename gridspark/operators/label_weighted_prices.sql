-- Volume-weighted daily clearing price per label.
WITH p AS (SELECT timestamp, market, avg(CASE WHEN CAST(price AS VARCHAR) = 'nan' THEN NULL ELSE price END) AS price
           FROM (SELECT DISTINCT * FROM market_price) WHERE market IS NOT NULL GROUP BY ALL),
v AS (SELECT timestamp, market, avg(CASE WHEN CAST(volume_mw AS VARCHAR) = 'nan' THEN NULL ELSE volume_mw END) AS vol
      FROM (SELECT DISTINCT * FROM market_volume) WHERE market IS NOT NULL GROUP BY ALL),
j AS (SELECT p.market, CAST(timezone('America/Los_Angeles', p.timestamp) AS DATE) AS day, price, vol
      FROM p JOIN v USING (timestamp, market) WHERE price IS NOT NULL AND vol IS NOT NULL)
SELECT market, day, count(*) AS n_pairs, sum(vol) AS volume,
       CASE WHEN sum(vol) <> 0 THEN sum(price * vol) / sum(vol) END AS weighted_price
FROM j GROUP BY ALL
