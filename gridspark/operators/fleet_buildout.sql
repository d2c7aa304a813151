-- Existing and new battery capacity at each month end of 2021-01 .. 2025-06 by the as-of rule.
WITH v AS (
    SELECT resource_id, CASE WHEN CAST(net_dependable_capacity AS VARCHAR) = 'nan' THEN NULL ELSE net_dependable_capacity END AS cap,
           CAST(timezone('UTC', cod) AS DATE) AS cod, CAST(timezone('UTC', valid_from) AS DATE) AS vf,
           CAST(timezone('UTC', valid_to) AS DATE) AS vt
    FROM (SELECT DISTINCT * FROM gen_capabilities WHERE energy_source = 'LESR' AND cod IS NOT NULL)
), ends AS (
    SELECT last_day(CAST(unnest(generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2025-06-01', INTERVAL 1 MONTH)) AS DATE)) AS d
), hits AS (
    SELECT d, resource_id, cap, row_number() OVER (PARTITION BY d, resource_id ORDER BY vf, cap DESC) AS rn
    FROM ends JOIN v ON v.cod <= d AND v.vf <= d AND (v.vt IS NULL OR v.vt > d)
), x AS (
    SELECT e.d, coalesce(sum(h.cap), 0) AS x FROM ends e LEFT JOIN (SELECT * FROM hits WHERE rn = 1) h ON h.d = e.d GROUP BY e.d
)
SELECT d AS period_end,
       CASE WHEN row_number() OVER (ORDER BY d) = 1 THEN x ELSE lag(x) OVER (ORDER BY d) END AS existing_capacity,
       CASE WHEN row_number() OVER (ORDER BY d) = 1 THEN NULL ELSE x - lag(x) OVER (ORDER BY d) END AS new_capacity
FROM x
