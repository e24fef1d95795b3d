-- The last price and the volume of each symbol and minute.
SELECT symbol, trade_date, minute_start, last(price ORDER BY trade_time_ms, trade_id) AS close_price,
       sum(quantity) AS volume
FROM (${priced_trades})
GROUP BY symbol, trade_date, minute_start
