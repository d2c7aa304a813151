-- Batteries of either register, their capacities and their nodes with prices.
WITH m AS (SELECT RESOURCE_ID AS id, sum(CASE WHEN CAST(mw AS VARCHAR) = 'nan' THEN NULL ELSE mw END) AS mw
           FROM (SELECT DISTINCT RESOURCE_ID, GEN_UNIT_NAME, NET_DEPENDABLE_CAPACITY AS mw FROM master_list WHERE ENERGY_SOURCE = 'LESR') GROUP BY ALL),
v AS (SELECT resource_id AS id, CASE WHEN CAST(net_dependable_capacity AS VARCHAR) = 'nan' THEN NULL ELSE net_dependable_capacity END AS mw,
             row_number() OVER (PARTITION BY resource_id ORDER BY valid_from DESC NULLS LAST, CASE WHEN CAST(net_dependable_capacity AS VARCHAR) = 'nan' THEN NULL ELSE net_dependable_capacity END DESC NULLS LAST) AS n
      FROM gen_capabilities WHERE energy_source = 'LESR'),
c AS (SELECT id, mw FROM v WHERE n = 1),
p AS (SELECT DISTINCT node FROM lmp WHERE CASE WHEN CAST(lmp AS VARCHAR) = 'nan' THEN NULL ELSE lmp END IS NOT NULL),
k AS (SELECT RESOURCE_ID AS id, count(DISTINCT NODE_ID) AS nodes, count(DISTINCT node) AS priced FROM resource_nodes LEFT JOIN p ON node = NODE_ID GROUP BY ALL),
ids AS (SELECT id FROM m UNION SELECT id FROM c)
SELECT id, m.id IS NOT NULL, c.id IS NOT NULL, m.mw, c.mw, c.mw - m.mw, coalesce(nodes, 0), coalesce(priced, 0)
FROM ids LEFT JOIN m USING (id) LEFT JOIN c USING (id) LEFT JOIN k USING (id)
