SELECT record_id, symbol, trade_id, price, quantity, window_start, vwap,
       CASE WHEN price_stddev > 0 THEN (price - price_mean) / price_stddev ELSE 0 END AS price_zscore,
       CASE WHEN volume_stddev > 0 THEN (quantity - volume_mean) / volume_stddev ELSE 0 END AS volume_zscore,
       abs(price_zscore) > 3 AS is_anomalous,
       CASE WHEN abs(price_zscore) > 5 THEN 'CRITICAL' WHEN is_anomalous THEN 'HIGH' ELSE 'NORMAL' END AS severity,
       CASE WHEN is_anomalous THEN 'PRICE_ANOMALY' ELSE 'NORMAL' END AS alert_type
FROM (${trade_stats_join})
