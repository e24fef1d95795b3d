WITH recent AS (
    SELECT DISTINCT * FROM signal_events
    WHERE computed_at > (SELECT max(computed_at) FROM signal_events) - INTERVAL 1800 SECOND
)
SELECT w.symbol, count(record_id) AS signals, count(*) FILTER (is_anomalous) AS anomalies,
       max(abs(price_zscore)) FILTER (isfinite(price_zscore)) AS peak_zscore,
       max(computed_at::TIMESTAMP) FILTER (is_anomalous) AS last_anomaly_at,
       CASE WHEN signals = 0 THEN 'NO_DATA' WHEN bool_or(severity = 'CRITICAL') THEN 'CRITICAL'
            WHEN bool_or(severity = 'HIGH') THEN 'HIGH' ELSE 'NORMAL' END AS risk_level
FROM watchlist w LEFT JOIN recent r ON upper(r.symbol) = w.symbol
GROUP BY w.symbol
