-- The whole capability table.
SELECT * FROM gen_capabilities
