WITH held AS (
    SELECT *, lead(trade_time_ms) OVER (PARTITION BY symbol, trade_date ORDER BY trade_time_ms, trade_id)
              - trade_time_ms AS held_ms
    FROM (${priced_trades})
),
averages AS (
    SELECT symbol, trade_date, sum(turnover) / sum(quantity) AS vwap, avg(price) AS mean_price,
           sum(price::DOUBLE * held_ms) / nullif(sum(held_ms), 0) AS twap
    FROM held
    GROUP BY symbol, trade_date
),
steps AS (
    SELECT symbol, trade_date, ln(close_price::DOUBLE / lag(close_price::DOUBLE) OVER w) AS log_return,
           1 - close_price::DOUBLE / max(close_price::DOUBLE) OVER w AS drawdown
    FROM (${minute_closes})
    WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY minute_start)
)
SELECT symbol, trade_date, vwap, mean_price, twap,
       sqrt(coalesce(sum(log_return * log_return), 0)) AS realized_volatility, max(drawdown) AS max_drawdown
FROM averages JOIN steps USING (symbol, trade_date)
GROUP BY ALL
