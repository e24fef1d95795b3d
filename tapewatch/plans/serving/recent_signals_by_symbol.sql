SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY computed_at DESC, id DESC)::INT AS list_rank
FROM (${stored_signals})
WHERE symbol IN (SELECT upper(symbol) FROM watchlist)
QUALIFY list_rank <= 50
