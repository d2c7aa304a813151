-- Day-ahead price KPIs per node and local month.
WITH rows AS (
    SELECT DISTINCT node, intervalstarttime AS ts,
           CASE WHEN CAST(lmp AS VARCHAR) = 'nan' THEN NULL ELSE lmp END AS lmp,
           CAST(timezone('America/Los_Angeles', intervalstarttime) AS DATE) AS day
    FROM lmp WHERE market_run_id = 'DAM'
), marked AS (
    SELECT *, row_number() OVER (PARTITION BY node, day ORDER BY lmp DESC NULLS LAST) AS r_desc,
              row_number() OVER (PARTITION BY node, day ORDER BY lmp ASC NULLS LAST) AS r_asc,
              sum(CASE WHEN coalesce(lmp < 0, false) THEN 0 ELSE 1 END)
                  OVER (PARTITION BY node, day ORDER BY ts ROWS UNBOUNDED PRECEDING) AS island
    FROM rows
), islands AS (
    SELECT node, day, island, count(*) FILTER (WHERE lmp < 0) AS run FROM marked GROUP BY ALL
), stats AS (
    SELECT node, day, count(*) AS n_rows, count(lmp) AS n_priced, min(lmp) AS min_lmp, max(lmp) AS max_lmp,
           avg(lmp) AS mean_lmp, count(*) FILTER (WHERE lmp < 0) AS n_negative,
           coalesce(sum(lmp) FILTER (WHERE lmp < 0), 0) AS negative_sum,
           CASE WHEN count(lmp) < count(*) THEN NULL WHEN count(*) <= 4 THEN 0.0
                ELSE sum(CASE WHEN r_desc <= 4 THEN lmp END) - sum(CASE WHEN r_asc <= 4 THEN lmp END) END AS spread
    FROM marked GROUP BY ALL
), daily AS (
    SELECT s.*, (SELECT max(run) FROM islands i WHERE i.node = s.node AND i.day = s.day) AS longest_run FROM stats s
), bounds AS (SELECT node, min(day) AS d0, max(day) AS d1 FROM daily GROUP BY node),
cal AS (SELECT node, CAST(unnest(generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
filled AS (
    SELECT c.node, c.day, coalesce(d.n_rows, 0) AS n_rows, coalesce(d.n_negative, 0) AS n_negative,
           coalesce(d.negative_sum, 0) AS negative_sum, CASE WHEN d.node IS NULL THEN 0.0 ELSE d.spread END AS spread,
           coalesce(d.longest_run, 0) AS longest_run
    FROM cal c LEFT JOIN daily d USING (node, day)
)
SELECT node, CAST(date_trunc('month', day) AS DATE) AS month, avg(spread) AS tb4_spread,
       sum(n_negative) / 1.0 AS negative_hours,
       CASE WHEN sum(n_negative) > 0 THEN sum(negative_sum) / sum(n_negative) END AS avg_negative_price,
       avg(longest_run) / 1.0 AS avg_negative_duration
FROM filled GROUP BY ALL
