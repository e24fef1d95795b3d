-- Each landed record with a time and no NaN or infinite figure, once, with its window.
SELECT DISTINCT record_id, symbol, price, quantity, trade_time_ms, trade_id,
       time_bucket(INTERVAL 30 SECOND, epoch_ms(trade_time_ms)) AS window_start,
       window_start + INTERVAL 30 SECOND AS window_end
FROM trade_events
WHERE trade_time_ms IS NOT NULL AND coalesce(isfinite(price), true) AND coalesce(isfinite(quantity), true)
