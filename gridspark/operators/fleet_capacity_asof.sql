-- Fleet capacity on each day of 2021-01-01 .. 2025-06-30 by the as-of rule.
WITH v AS (
    SELECT resource_id, CASE WHEN CAST(net_dependable_capacity AS VARCHAR) = 'nan' THEN NULL ELSE net_dependable_capacity END AS cap,
           CAST(timezone('UTC', cod) AS DATE) AS cod, CAST(timezone('UTC', valid_from) AS DATE) AS vf,
           CAST(timezone('UTC', valid_to) AS DATE) AS vt
    FROM (SELECT DISTINCT * FROM gen_capabilities WHERE energy_source = 'LESR' AND cod IS NOT NULL)
), cal AS (
    SELECT CAST(unnest(generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS d
), hits AS (
    SELECT d, resource_id, cap, row_number() OVER (PARTITION BY d, resource_id ORDER BY vf, cap DESC) AS rn
    FROM cal JOIN v ON v.cod <= d AND v.vf <= d AND (v.vt IS NULL OR v.vt > d)
)
SELECT c.d AS date, coalesce(sum(h.cap), 0) AS capacity_mw, count(h.resource_id) AS n_resources
FROM cal c LEFT JOIN (SELECT * FROM hits WHERE rn = 1) h ON h.d = c.d GROUP BY c.d
