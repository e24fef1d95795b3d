-- The audit log with its metadata as JSON, or null if that is not valid.
SELECT *, CASE WHEN json_valid(metadata) THEN metadata::JSON END AS members FROM compliance_audit_log
