-- The alert table with plain UTC timestamps.
SELECT * REPLACE (reviewed_at::TIMESTAMP AS reviewed_at, created_at::TIMESTAMP AS created_at) FROM aml_alerts
