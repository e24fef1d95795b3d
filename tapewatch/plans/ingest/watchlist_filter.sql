SELECT * REPLACE (ingested_at::TIMESTAMP AS ingested_at)
FROM trade_events
WHERE upper(symbol) IN (SELECT symbol FROM watchlist)
