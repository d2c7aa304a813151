-- One generation row per UTC start; local wall clock from the text, offset dropped.
SELECT DISTINCT interval_start_utc AS ts_utc,
       strptime(substr(interval_start_local, 1, 19), '%Y-%m-%dT%H:%M:%S') AS timestamp,
       CASE WHEN CAST(solar AS VARCHAR) = 'nan' THEN NULL ELSE solar END AS solar, CASE WHEN CAST(wind AS VARCHAR) = 'nan' THEN NULL ELSE wind END AS wind,
       CASE WHEN CAST(geothermal AS VARCHAR) = 'nan' THEN NULL ELSE geothermal END AS geothermal, CASE WHEN CAST(biomass AS VARCHAR) = 'nan' THEN NULL ELSE biomass END AS biomass,
       CASE WHEN CAST(biogas AS VARCHAR) = 'nan' THEN NULL ELSE biogas END AS biogas, CASE WHEN CAST(small_hydro AS VARCHAR) = 'nan' THEN NULL ELSE small_hydro END AS small_hydro,
       CASE WHEN CAST(coal AS VARCHAR) = 'nan' THEN NULL ELSE coal END AS coal, CASE WHEN CAST(nuclear AS VARCHAR) = 'nan' THEN NULL ELSE nuclear END AS nuclear,
       CASE WHEN CAST(large_hydro AS VARCHAR) = 'nan' THEN NULL ELSE large_hydro END AS large_hydro, CASE WHEN CAST(imports AS VARCHAR) = 'nan' THEN NULL ELSE imports END AS imports,
       CASE WHEN CAST(other AS VARCHAR) = 'nan' THEN NULL ELSE other END AS other, CASE WHEN CAST(natural_gas AS VARCHAR) = 'nan' THEN NULL ELSE natural_gas END AS natural_gas,
       CASE WHEN CAST(batteries AS VARCHAR) = 'nan' THEN NULL ELSE batteries END AS batteries
FROM fuel_mix
