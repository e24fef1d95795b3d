WITH trades AS (
    SELECT *, CASE WHEN is_buyer_maker THEN 'SELL' ELSE 'BUY' END AS side,
           CASE WHEN is_buyer_maker THEN seller_order_id ELSE buyer_order_id END AS order_id
    FROM trade_events
    WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND trade_time_ms IS NOT NULL AND is_buyer_maker IS NOT NULL
      AND isfinite(price) AND isfinite(quantity) AND price > 0 AND quantity > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY record_id) = 1
)
SELECT symbol, side, order_id, count(*) AS fills, count(DISTINCT price) AS price_levels, sum(quantity) AS quantity,
       min(trade_time_ms) AS first_ms, first(price ORDER BY trade_time_ms, trade_id) AS first_price,
       last(price ORDER BY trade_time_ms, trade_id) AS last_price,
       10000 * (last_price - first_price) / first_price AS move_bps
FROM trades
WHERE order_id IS NOT NULL
GROUP BY symbol, side, order_id
HAVING price_levels >= 5
