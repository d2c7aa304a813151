-- Daily capacity as stored, NaN as null.
SELECT date, CASE WHEN CAST(mw_capacity AS VARCHAR) = 'nan' THEN NULL ELSE mw_capacity END AS mw_capacity, CASE WHEN CAST(mwh_capacity AS VARCHAR) = 'nan' THEN NULL ELSE mwh_capacity END AS mwh_capacity
FROM fleet_capacity
