-- Battery versions with an operation date, dates as UTC calendar dates.
WITH g AS (SELECT DISTINCT * FROM gen_capabilities WHERE energy_source = 'LESR' AND cod IS NOT NULL)
SELECT resource_id, resource_name, CASE WHEN CAST(net_dependable_capacity AS VARCHAR) = 'nan' THEN NULL ELSE net_dependable_capacity END AS net_dependable_capacity, zone,
       CAST(timezone('UTC', cod) AS DATE) AS cod, CAST(timezone('UTC', valid_from) AS DATE) AS valid_from,
       CAST(timezone('UTC', valid_to) AS DATE) AS valid_to
FROM g
