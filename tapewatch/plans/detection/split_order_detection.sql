WITH trades AS (
    SELECT * FROM trade_events
    WHERE trade_id IS NOT NULL AND trade_time_ms IS NOT NULL
      AND isfinite(price) AND isfinite(quantity) AND price > 0 AND quantity > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY record_id) = 1
),
sides AS (
    SELECT *, unnest(['BUY', 'SELL']) AS side, unnest([buyer_order_id, seller_order_id]) AS order_id FROM trades
)
SELECT symbol, side, order_id, count(*) AS fills, sum(price * quantity) AS total_notional,
       max(price * quantity) AS largest_fill, min(trade_time_ms) AS first_ms, max(trade_time_ms) AS last_ms
FROM sides JOIN watchlist USING (symbol)
WHERE order_id IS NOT NULL
GROUP BY symbol, side, order_id, review_threshold
HAVING total_notional >= review_threshold AND largest_fill < review_threshold
