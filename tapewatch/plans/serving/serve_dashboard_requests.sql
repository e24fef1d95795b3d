WITH asked AS (
    SELECT request_id, requested_at, unnest(['BTCUSDT', 'ETHUSDT', 'SOLUSDT', 'XRPUSDT']) AS symbol,
           (SELECT count(*) FROM signal_events WHERE is_anomalous AND computed_at <= requested_at) AS active_alerts
    FROM api_requests
    WHERE endpoint = '/risk/dashboard'
)
SELECT request_id, r.symbol, vwap, price_zscore AS zscore, active_alerts
FROM asked r LEFT JOIN signal_events s
    ON upper(s.symbol) = r.symbol AND epoch_us(requested_at) - epoch_us(computed_at) BETWEEN 0 AND 299999999
QUALIFY row_number() OVER (PARTITION BY request_id, r.symbol ORDER BY computed_at DESC, record_id DESC) = 1
