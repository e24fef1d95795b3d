SELECT * REPLACE (created_at::TIMESTAMP AS created_at),
       row_number() OVER (ORDER BY created_at DESC, id DESC)::INT AS list_rank
FROM compliance_audit_log
QUALIFY list_rank <= 100
