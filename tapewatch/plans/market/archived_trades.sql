-- Each archived trade with its time, window, minute, date and value.
SELECT *, epoch_ms(trade_time_ms) AS traded_at, time_bucket(INTERVAL 30 SECOND, traded_at) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, traded_at) AS minute_start, traded_at::DATE AS trade_date,
       price::DOUBLE * quantity::DOUBLE AS turnover
FROM raw_trades
