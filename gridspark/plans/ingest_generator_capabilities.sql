-- Distinct capability rows.
SELECT DISTINCT * FROM gen_capabilities
