WITH first_signals AS (
    SELECT *, try_cast(price::VARCHAR AS DECIMAL(20, 8)) AS price_at_alert,
           try_cast(quantity::VARCHAR AS DECIMAL(20, 8)) AS volume_at_alert
    FROM signal_events
    WHERE is_anomalous AND symbol IS NOT NULL AND trade_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY computed_at, record_id) = 1
)
SELECT s.symbol, trade_id,
       regexp_replace(sha256(to_json([s.symbol, trade_id::VARCHAR])::VARCHAR),
                      '^(.{8})(.{4})(.{4})(.{4})(.{12}).*', '\1-\2-\3-\4-\5') AS alert_id,
       alert_type, severity, price_at_alert, volume_at_alert,
       CASE WHEN abs(price * quantity) < 1e19 THEN try_cast(price_at_alert * volume_at_alert AS DECIMAL(20, 2)) END
           AS notional_at_alert,
       try_cast(price_zscore::VARCHAR AS DECIMAL(10, 4)) AS zscore_at_alert,
       coalesce(notional_at_alert >= review_threshold, false) AS regulatory_threshold_breached,
       regulatory_threshold_breached OR severity = 'CRITICAL' AS fintrac_reportable,
       'OPEN' AS status, computed_at::TIMESTAMP AS created_at
FROM first_signals s LEFT JOIN watchlist w ON w.symbol = upper(s.symbol)
