SELECT symbol, lag(trade_id) OVER w AS after_trade_id, trade_id AS before_trade_id,
       trade_id - after_trade_id - 1 AS missing_trades, lag(trade_time_ms) OVER w AS after_time_ms,
       trade_time_ms AS before_time_ms
FROM raw_trades
WINDOW w AS (PARTITION BY symbol ORDER BY trade_id)
QUALIFY missing_trades > 0
