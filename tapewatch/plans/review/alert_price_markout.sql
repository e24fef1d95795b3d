WITH quotes AS (
    SELECT a.id, a.symbol, delay, last(price ORDER BY trade_time_ms, trade_id) AS price
    FROM (SELECT *, unnest([0, 60, 300]) AS delay FROM aml_alerts) a LEFT JOIN (${priced_trades}) t
        ON t.symbol = a.symbol
       AND epoch_us(created_at) + delay * 1000000 - trade_time_ms * 1000 BETWEEN 0 AND 600000000
    GROUP BY a.id, a.symbol, delay
)
SELECT id, symbol, max(price) FILTER (delay = 0) AS price_then, max(price) FILTER (delay = 60) AS price_after_60s,
       max(price) FILTER (delay = 300) AS price_after_300s,
       10000 * (price_after_300s - price_then)::DOUBLE / price_then::DOUBLE AS move_bps
FROM quotes
GROUP BY id, symbol
