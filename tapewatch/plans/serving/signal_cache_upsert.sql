SELECT upper(symbol) AS symbol, vwap, price_zscore AS zscore, computed_at::TIMESTAMP AS updated_at,
       updated_at + INTERVAL 300 SECOND AS expires_at, count(*) FILTER (is_anomalous) OVER w AS anomalies,
       (SELECT count(*) FROM signal_events WHERE is_anomalous) AS active_alerts
FROM signal_events
WHERE symbol IS NOT NULL
WINDOW w AS (PARTITION BY upper(symbol))
QUALIFY row_number() OVER (w ORDER BY computed_at DESC, record_id DESC) = 1
