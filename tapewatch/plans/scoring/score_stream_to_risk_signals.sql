-- All columns but computed_at, which is the clock. Going through text rounds a double's shortest decimal form.
SELECT message_id, symbol, window_start, window_start + INTERVAL 30 SECOND AS window_end,
       vwap::VARCHAR::DECIMAL(20, 8)::DOUBLE AS vwap,
       price_zscore::VARCHAR::DECIMAL(10, 4)::DOUBLE AS price_zscore,
       volume_zscore::VARCHAR::DECIMAL(10, 4)::DOUBLE AS volume_zscore,
       trade_count::INT AS trade_count, total_volume::VARCHAR::DECIMAL(20, 8)::DOUBLE AS total_volume,
       NULL::DOUBLE AS anomaly_score, true AS is_anomalous
FROM (${scored_messages})
WHERE abs(price_zscore) > 3 AND abs(vwap) < 1e12 AND abs(total_volume) < 1e12 AND length(symbol) <= 20
