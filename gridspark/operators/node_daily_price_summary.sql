-- Daily price statistics per node and market (n = 4 day-ahead, 48 real-time for the spread).
WITH rows AS (
    SELECT DISTINCT node, CASE market_run_id WHEN 'DAM' THEN 'da' ELSE 'rt' END AS market, intervalstarttime AS ts,
           CASE WHEN CAST(lmp AS VARCHAR) = 'nan' THEN NULL ELSE lmp END AS lmp,
           CAST(timezone('America/Los_Angeles', intervalstarttime) AS DATE) AS day
    FROM lmp WHERE market_run_id IN ('DAM', 'RTM')
), marked AS (
    SELECT *, CASE market WHEN 'da' THEN 4 ELSE 48 END AS n,
              row_number() OVER (PARTITION BY node, market, day ORDER BY lmp DESC NULLS LAST) AS r_desc,
              row_number() OVER (PARTITION BY node, market, day ORDER BY lmp ASC NULLS LAST) AS r_asc,
              sum(CASE WHEN coalesce(lmp < 0, false) THEN 0 ELSE 1 END)
                  OVER (PARTITION BY node, market, day ORDER BY ts ROWS UNBOUNDED PRECEDING) AS island
    FROM rows
), islands AS (
    SELECT node, market, day, max(run) AS longest_negative_run
    FROM (SELECT node, market, day, island, count(*) FILTER (WHERE lmp < 0) AS run FROM marked GROUP BY ALL) GROUP BY ALL
)
SELECT node, market, day, count(*) AS n_rows, count(lmp) AS n_priced, min(lmp) AS min_lmp, max(lmp) AS max_lmp,
       avg(lmp) AS mean_lmp, count(*) FILTER (WHERE lmp < 0) AS n_negative,
       CASE WHEN count(lmp) < count(*) THEN NULL WHEN count(*) <= max(n) THEN 0.0
            ELSE sum(CASE WHEN r_desc <= n THEN lmp END) - sum(CASE WHEN r_asc <= n THEN lmp END) END AS tb4_spread,
       any_value(i.longest_negative_run) AS longest_negative_run
FROM marked JOIN islands i USING (node, market, day) GROUP BY node, market, day
