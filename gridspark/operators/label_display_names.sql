-- Display names of the volume table's labels.
WITH m AS (SELECT DISTINCT market FROM market_volume WHERE market IS NOT NULL)
SELECT market, array_to_string(list_transform(string_split_regex(market, '[\s;.\-_]'), lambda x:
    CASE x WHEN 'ifm' THEN 'Integrated Forward Market' WHEN 'fmm' THEN '15-Minute Market'
           WHEN 'rtd' THEN 'Real-Time Dispatch' WHEN 'ruc' THEN 'Residual Unit Commitment'
           WHEN 'energy' THEN 'Energy' WHEN 'sr' THEN 'Spinning Reserve' WHEN 'nsr' THEN 'Non-Spinning Reserve'
           WHEN 'rd' THEN 'Regulation Down' WHEN 'ru' THEN 'Regulation Up' ELSE x END), ' ') AS display
FROM m
