-- Last known fleet capacity per month, from the earliest to the latest month of the table.
WITH c AS (SELECT date, CASE WHEN CAST(mw_capacity AS VARCHAR) = 'nan' THEN NULL ELSE mw_capacity END AS mw FROM fleet_capacity),
span AS (SELECT date_trunc('month', min(date)) AS m0, date_trunc('month', max(date)) AS m1 FROM c),
months AS (SELECT CAST(unnest(generate_series(m0, m1, INTERVAL 1 MONTH)) AS DATE) AS m FROM span),
known AS (SELECT CAST(date_trunc('month', date) AS DATE) AS m, max(date) AS as_of FROM c WHERE mw IS NOT NULL GROUP BY 1)
SELECT last_day(months.m) AS period_end, known.as_of, c.mw AS mw_capacity
FROM months LEFT JOIN known USING (m) LEFT JOIN c ON c.date = known.as_of
