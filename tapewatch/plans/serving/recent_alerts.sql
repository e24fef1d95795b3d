SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC)::INT AS list_rank
FROM (${stored_alerts})
QUALIFY list_rank <= 50
