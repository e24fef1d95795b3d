-- All columns but computed_at, which is the clock.
SELECT message_id, symbol, trade_id, price, quantity, notional_value, vwap, price_zscore, volume_zscore,
       abs(price_zscore) > 3 AS is_anomalous,
       CASE WHEN abs(price_zscore) > 5 THEN 'CRITICAL' WHEN is_anomalous THEN 'HIGH' ELSE 'NORMAL' END AS severity,
       CASE WHEN is_anomalous THEN 'PRICE_ANOMALY' ELSE 'NORMAL' END AS alert_type,
       s.window_start::VARCHAR AS window_start, (s.window_start + INTERVAL 30 SECOND)::VARCHAR AS window_end,
       trade_time_iso
FROM (${scored_messages}) s
