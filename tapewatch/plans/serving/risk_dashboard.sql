SELECT symbol, list_position, updated_at IS NOT NULL AS is_live, vwap, zscore,
       (SELECT count(*) FROM signal_events WHERE is_anomalous) AS active_alerts
FROM watchlist LEFT JOIN (${live_entries}) USING (symbol)
