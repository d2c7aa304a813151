-- One revenue row per instant and label in market time.
SELECT DISTINCT timestamp AS ts_utc, timezone('America/Los_Angeles', timestamp) AS timestamp, market,
       CASE WHEN CAST(revenue AS VARCHAR) = 'nan' THEN NULL ELSE revenue END AS revenue
FROM market_revenue
