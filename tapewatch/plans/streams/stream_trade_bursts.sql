WITH paused AS (
    SELECT *, coalesce(trade_time_ms - lag(trade_time_ms) OVER (PARTITION BY symbol ORDER BY trade_time_ms) > 2000,
                       true) AS begins
    FROM (${timely_trades})
    WHERE price > 0 AND quantity > 0
)
SELECT symbol, min(trade_time_ms) AS first_ms, max(trade_time_ms) AS last_ms, count(*) AS trade_count,
       count(*) FILTER (is_buyer_maker) AS sell_trades, sum(price * quantity) AS notional
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY symbol ORDER BY trade_time_ms) AS run FROM paused)
GROUP BY symbol, run
HAVING trade_count >= 10
