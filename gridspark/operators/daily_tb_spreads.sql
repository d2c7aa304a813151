-- Daily top-bottom spread per node, day-ahead market, tb = 4 (n = 4 hourly prices).
WITH rows AS (
    SELECT DISTINCT node, intervalstarttime AS ts_utc,
           CASE WHEN CAST(lmp AS VARCHAR) = 'nan' THEN NULL ELSE lmp END AS lmp,
           CAST(timezone('America/Los_Angeles', intervalstarttime) AS DATE) AS day
    FROM lmp WHERE market_run_id = 'DAM'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY node, day ORDER BY lmp DESC NULLS LAST) AS r_desc,
              row_number() OVER (PARTITION BY node, day ORDER BY lmp ASC NULLS LAST) AS r_asc
    FROM rows
), daily AS (
    SELECT node, day, count(*) AS n_rows, count(lmp) AS n_priced,
           sum(CASE WHEN r_desc <= 4 THEN lmp END) - sum(CASE WHEN r_asc <= 4 THEN lmp END) AS raw_spread
    FROM ranked GROUP BY node, day
), bounds AS (
    SELECT node, min(day) AS d0, max(day) AS d1 FROM daily GROUP BY node
), cal AS (
    SELECT node, CAST(unnest(generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM bounds
)
SELECT c.node, c.day, coalesce(d.n_rows, 0) AS n_rows,
       CASE WHEN d.n_rows IS NULL THEN 0.0
            WHEN d.n_priced < d.n_rows THEN NULL
            WHEN d.n_rows <= 4 THEN 0.0
            ELSE d.raw_spread END AS spread
FROM cal c LEFT JOIN daily d USING (node, day)
