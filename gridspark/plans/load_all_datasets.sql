-- Raw and curated rows of each dataset and the span of its intervals.
SELECT 'energy_prices' AS dataset, (SELECT count(*) FROM lmp) AS landed_rows, count(*) AS curated_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT node, market_run_id, intervalstarttime AS ts FROM lmp)
UNION ALL
SELECT 'as_prices' AS dataset, (SELECT count(*) FROM anc_prices) AS landed_rows, count(*) AS curated_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT anc_region, market_run_id, intervalstarttime AS ts FROM anc_prices)
UNION ALL
SELECT 'contracted_volumes' AS dataset, (SELECT count(*) FROM market_volume) AS landed_rows, count(*) AS curated_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT *, timestamp AS ts FROM market_volume WHERE market IS NULL OR market NOT IN ('ifm nr', 'fmm nr'))
UNION ALL
SELECT 'index_volume' AS dataset, (SELECT count(*) FROM market_volume) AS landed_rows, count(*) AS curated_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT *, timestamp AS ts FROM market_volume)
UNION ALL
SELECT 'index_price' AS dataset, (SELECT count(*) FROM market_price) AS landed_rows, count(*) AS curated_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT *, timestamp AS ts FROM market_price)
UNION ALL
SELECT 'index_revenue' AS dataset, (SELECT count(*) FROM market_revenue) AS landed_rows, count(*) AS curated_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT timestamp AS ts, market FROM market_revenue)
UNION ALL
SELECT 'index_capacity' AS dataset, (SELECT count(*) FROM fleet_capacity) AS landed_rows, count(*) AS curated_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT CAST(NULL AS TIMESTAMPTZ) AS ts FROM fleet_capacity)
UNION ALL
SELECT 'load' AS dataset, (SELECT count(*) FROM system_load) AS landed_rows, count(*) AS curated_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT interval_start_utc AS ts FROM system_load)
UNION ALL
SELECT 'fuel_mix' AS dataset, (SELECT count(*) FROM fuel_mix) AS landed_rows, count(*) AS curated_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT interval_start_utc AS ts FROM fuel_mix)
UNION ALL
SELECT 'renewables' AS dataset, (SELECT count(*) FROM renewables) AS landed_rows, count(*) AS curated_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT intervalstarttime AS ts, trading_hub, renewable_type FROM renewables)
UNION ALL
SELECT 'generator_capabilities' AS dataset, (SELECT count(*) FROM gen_capabilities) AS landed_rows, count(*) AS curated_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT *, CAST(NULL AS TIMESTAMPTZ) AS ts FROM gen_capabilities)
UNION ALL
SELECT 'resource_nodes' AS dataset, (SELECT count(*) FROM resource_nodes) AS landed_rows, count(*) AS curated_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT *, CAST(NULL AS TIMESTAMPTZ) AS ts FROM resource_nodes)
UNION ALL
SELECT 'battery_master_list' AS dataset, (SELECT count(*) FROM master_list) AS landed_rows, count(*) AS curated_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT RESOURCE_ID, CAST(NULL AS TIMESTAMPTZ) AS ts FROM master_list
      WHERE RESOURCE_AGG_TYPE = 'N' AND ENERGY_SOURCE = 'LESR' AND COD IS NOT NULL)
