-- Battery master list (first qualifying row per resource in file order) with its distinct nodes.
WITH ml AS (
    SELECT *, row_number() OVER () AS pos FROM master_list
), b AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY RESOURCE_ID ORDER BY pos) AS rn FROM ml
                   WHERE RESOURCE_AGG_TYPE = 'N' AND ENERGY_SOURCE = 'LESR' AND COD IS NOT NULL) WHERE rn = 1
)
SELECT b.RESOURCE_ID, b.GEN_UNIT_NAME, b.NET_DEPENDABLE_CAPACITY, b.ZONE, CAST(b.COD AS DATE) AS COD, n.NODE_ID
FROM b LEFT JOIN (SELECT DISTINCT RESOURCE_ID, NODE_ID FROM resource_nodes) n USING (RESOURCE_ID)
