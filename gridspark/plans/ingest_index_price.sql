-- Distinct clearing price rows in market time.
SELECT timestamp AS ts_utc, timezone('America/Los_Angeles', timestamp) AS timestamp, market,
       CASE WHEN CAST(price AS VARCHAR) = 'nan' THEN NULL ELSE price END AS price, price_unit
FROM (SELECT DISTINCT * FROM market_price)
