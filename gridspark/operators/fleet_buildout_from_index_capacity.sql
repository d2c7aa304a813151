-- Existing and new capacity per month from the last known daily capacity, 2021-01-01 .. 2025-06-30.
WITH c AS (SELECT date, CASE WHEN CAST(mw_capacity AS VARCHAR) = 'nan' THEN NULL ELSE mw_capacity END AS mw FROM fleet_capacity
           WHERE date BETWEEN DATE '2021-01-01' AND DATE '2025-06-30'),
span AS (SELECT date_trunc('month', min(date)) AS m0, date_trunc('month', max(date)) AS m1 FROM c),
months AS (SELECT CAST(unnest(generate_series(m0, m1, INTERVAL 1 MONTH)) AS DATE) AS m FROM span),
known AS (SELECT CAST(date_trunc('month', date) AS DATE) AS m, max(date) AS as_of FROM c WHERE mw IS NOT NULL GROUP BY 1),
x AS (SELECT last_day(months.m) AS period_end, c.mw AS x FROM months LEFT JOIN known USING (m) LEFT JOIN c ON c.date = known.as_of)
SELECT period_end,
       CASE WHEN row_number() OVER (ORDER BY period_end) = 1 THEN x ELSE lag(x) OVER (ORDER BY period_end) END AS existing_capacity,
       CASE WHEN row_number() OVER (ORDER BY period_end) = 1 THEN NULL ELSE x - lag(x) OVER (ORDER BY period_end) END AS new_capacity
FROM x
