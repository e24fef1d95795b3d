-- All columns but files_before and files_after, which depend on the layout.
SELECT epoch_ms(trade_time_ms)::DATE AS trade_date, symbol, count(*) AS trades,
       count(DISTINCT date_trunc('hour', ingested_at::TIMESTAMP)) AS loads,
       min(trade_id) AS min_trade_id, max(trade_id) AS max_trade_id,
       min(trade_time_ms) AS first_ms, max(trade_time_ms) AS last_ms,
       sum(quantity) AS total_volume, sum(notional_value) AS notional
FROM raw_trades
GROUP BY ALL
