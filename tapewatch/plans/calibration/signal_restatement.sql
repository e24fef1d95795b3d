SELECT s.id, s.symbol, t.window_start, s.trade_count AS stored_trades, s.vwap AS stored_vwap,
       count(*) AS archive_trades, sum(turnover) / nullif(sum(quantity), 0) AS archive_vwap,
       count(*) FILTER (abs(t.price_zscore) > 3) AS archive_anomalies, archive_anomalies > 0 AS is_confirmed
FROM risk_signals s JOIN (${scored_archive}) t ON t.symbol = s.symbol AND t.window_start = s.window_start::TIMESTAMP
GROUP BY s.id, s.symbol, t.window_start, s.trade_count, s.vwap
