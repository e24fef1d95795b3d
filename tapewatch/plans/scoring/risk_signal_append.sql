-- Going through text rounds a double's shortest decimal form.
SELECT record_id, symbol, window_start, window_end, s.vwap::VARCHAR::DECIMAL(20, 8)::DOUBLE AS vwap,
       price_zscore::VARCHAR::DECIMAL(10, 4)::DOUBLE AS price_zscore,
       volume_zscore::VARCHAR::DECIMAL(10, 4)::DOUBLE AS volume_zscore,
       trade_count::INT AS trade_count, total_volume::VARCHAR::DECIMAL(20, 8)::DOUBLE AS total_volume,
       NULL::DOUBLE AS anomaly_score, is_anomalous
FROM (${score_trades_backfill}) s JOIN (${window_statistics}) USING (symbol, window_start)
WHERE is_anomalous AND abs(s.vwap) < 1e12 AND abs(total_volume) < 1e12 AND length(symbol) <= 20
