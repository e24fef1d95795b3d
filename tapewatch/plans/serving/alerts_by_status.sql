SELECT *, row_number() OVER (PARTITION BY status ORDER BY created_at DESC, id DESC)::INT AS list_rank
FROM (${stored_alerts})
WHERE status IN ('OPEN', 'UNDER_REVIEW', 'ESCALATED', 'STR_FILED')
QUALIFY list_rank <= 50
