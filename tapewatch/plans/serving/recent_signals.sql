SELECT *, row_number() OVER (ORDER BY computed_at DESC, id DESC)::INT AS list_rank
FROM (${stored_signals})
QUALIFY list_rank <= 50
