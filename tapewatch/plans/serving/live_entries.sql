-- The cache entries that have not expired by the time of the latest signal.
SELECT * FROM (${signal_cache_upsert}) WHERE expires_at > (SELECT max(computed_at)::TIMESTAMP FROM signal_events)
