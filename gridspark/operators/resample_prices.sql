-- Hourly real-time price buckets per node on the local wall clock, empty hours kept.
WITH rows AS (
    SELECT DISTINCT node, intervalstarttime AS ts, CASE WHEN CAST(lmp AS VARCHAR) = 'nan' THEN NULL ELSE lmp END AS lmp,
           date_trunc('hour', timezone('America/Los_Angeles', intervalstarttime)) AS bucket
    FROM lmp WHERE market_run_id = 'RTM'
), agg AS (
    SELECT node, bucket, count(*) AS n_rows, avg(lmp) AS mean_lmp, min(lmp) AS min_lmp, max(lmp) AS max_lmp,
           coalesce(sum(lmp), 0) AS sum_lmp, arg_max(lmp, ts) FILTER (WHERE lmp IS NOT NULL) AS last_lmp
    FROM rows GROUP BY ALL
), bounds AS (SELECT node, min(bucket) AS b0, max(bucket) AS b1 FROM agg GROUP BY node),
cal AS (SELECT node, unnest(generate_series(b0, b1, INTERVAL 1 HOUR)) AS bucket FROM bounds)
SELECT c.node, c.bucket, coalesce(a.n_rows, 0) AS n_rows, a.mean_lmp, a.min_lmp, a.max_lmp, coalesce(a.sum_lmp, 0) AS sum_lmp,
       a.last_lmp
FROM cal c LEFT JOIN agg a USING (node, bucket)
