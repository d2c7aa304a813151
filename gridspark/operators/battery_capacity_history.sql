-- Capacity in force on every day up to the last change, gathered into runs of equal days.
WITH v AS (SELECT DISTINCT resource_id, net_dependable_capacity AS mw, CAST(timezone('UTC', cod) AS DATE) AS cod,
                  CAST(timezone('UTC', valid_from) AS DATE) AS a, CAST(timezone('UTC', valid_to) AS DATE) AS b
           FROM gen_capabilities WHERE energy_source = 'LESR' AND cod IS NOT NULL AND CASE WHEN CAST(net_dependable_capacity AS VARCHAR) = 'nan' THEN NULL ELSE net_dependable_capacity END IS NOT NULL AND valid_from IS NOT NULL),
span AS (SELECT min(least(a, cod)) AS lo, max(greatest(a, cod, coalesce(b, a))) + 1 AS hi FROM v),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
f AS (SELECT resource_id, d, mw, row_number() OVER (PARTITION BY resource_id, d ORDER BY a, mw DESC) AS n
      FROM days JOIN v ON cod <= d AND a <= d AND (b IS NULL OR b > d)),
g AS (SELECT *, lag(mw) OVER w AS last_mw, lag(d) OVER w AS last_d FROM f WHERE n = 1 WINDOW w AS (PARTITION BY resource_id ORDER BY d)),
k AS (SELECT *, sum(CASE WHEN last_d = d - 1 AND last_mw = mw THEN 0 ELSE 1 END) OVER (PARTITION BY resource_id ORDER BY d) AS run FROM g)
SELECT resource_id, min(d) AS start_date, CASE WHEN max(d) < (SELECT CAST(hi AS DATE) FROM span) THEN max(d) + 1 END AS end_date, min(mw) AS capacity_mw,
       min(mw) - coalesce(max(CASE WHEN last_d = d - 1 AND last_mw <> mw THEN last_mw END), 0) AS change_mw
FROM k GROUP BY resource_id, run
