-- Version in force per battery resource on 2024-11-03.
WITH v AS (
    SELECT resource_id, CASE WHEN CAST(net_dependable_capacity AS VARCHAR) = 'nan' THEN NULL ELSE net_dependable_capacity END AS cap,
           CAST(timezone('UTC', cod) AS DATE) AS cod, CAST(timezone('UTC', valid_from) AS DATE) AS vf,
           CAST(timezone('UTC', valid_to) AS DATE) AS vt
    FROM (SELECT DISTINCT * FROM gen_capabilities WHERE energy_source = 'LESR' AND cod IS NOT NULL)
), hits AS (
    SELECT *, row_number() OVER (PARTITION BY resource_id ORDER BY vf, cap DESC) AS rn FROM v
    WHERE cod <= DATE '2024-11-03' AND vf <= DATE '2024-11-03' AND (vt IS NULL OR vt > DATE '2024-11-03')
)
SELECT resource_id, cap AS net_dependable_capacity, cod, vf AS valid_from, vt AS valid_to FROM hits WHERE rn = 1
