SELECT symbol, time_bucket(INTERVAL 1 MINUTE, epoch_ms(trade_time_ms)) - to_minutes(age) AS window_start,
       window_start + INTERVAL 300 SECOND AS window_end, count(*) AS trade_count, sum(quantity) AS total_volume,
       sum(price * quantity) / sum(quantity) AS vwap, min(price) AS low_price, max(price) AS high_price
FROM (SELECT *, unnest(range(5)) AS age FROM (${timely_trades}) WHERE price > 0 AND quantity > 0)
GROUP BY symbol, window_start
