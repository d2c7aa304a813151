-- Battery capacity per zone at each month end of 2021-01 .. 2025-06.
WITH v AS (
    SELECT resource_id, zone, CASE WHEN CAST(net_dependable_capacity AS VARCHAR) = 'nan' THEN NULL ELSE net_dependable_capacity END AS cap,
           CAST(timezone('UTC', cod) AS DATE) AS cod, CAST(timezone('UTC', valid_from) AS DATE) AS vf,
           CAST(timezone('UTC', valid_to) AS DATE) AS vt
    FROM (SELECT DISTINCT * FROM gen_capabilities WHERE energy_source = 'LESR' AND cod IS NOT NULL)
), ends AS (
    SELECT last_day(CAST(unnest(generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2025-06-01', INTERVAL 1 MONTH)) AS DATE)) AS d
), hits AS (
    SELECT d, resource_id, zone, cap, row_number() OVER (PARTITION BY d, resource_id ORDER BY vf, cap DESC) AS rn
    FROM ends JOIN v ON v.cod <= d AND v.vf <= d AND (v.vt IS NULL OR v.vt > d)
)
SELECT d AS period_end, zone, sum(cap) AS capacity_mw, count(*) AS n_resources FROM hits WHERE rn = 1 GROUP BY ALL
