-- Whole-row distinct of the raw price table.
SELECT DISTINCT * FROM lmp
