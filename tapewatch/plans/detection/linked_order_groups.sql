WITH RECURSIVE trades AS (
    SELECT * FROM trade_events
    WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND buyer_order_id IS NOT NULL AND seller_order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY record_id) = 1
),
links AS MATERIALIZED (
    SELECT symbol, trade_id, trade_time_ms, buyer_order_id AS order_id, seller_order_id AS other_id FROM trades
    UNION
    SELECT symbol, trade_id, trade_time_ms, seller_order_id, buyer_order_id FROM trades
),
reach AS (
    SELECT symbol, order_id AS origin, order_id FROM links
    UNION
    SELECT symbol, origin, other_id FROM reach JOIN links USING (symbol, order_id) WHERE other_id > origin
),
members AS (SELECT symbol, order_id, min(origin) AS group_id FROM reach GROUP BY symbol, order_id)
SELECT symbol, group_id, count(DISTINCT order_id) AS order_count, count(DISTINCT trade_id) AS trade_count,
       first(order_id ORDER BY order_trades DESC, order_id) AS busiest_order_id,
       min(trade_time_ms) AS first_ms, max(trade_time_ms) AS last_ms
FROM (SELECT *, count(*) OVER (PARTITION BY symbol, order_id) AS order_trades FROM links)
JOIN members USING (symbol, order_id)
GROUP BY symbol, group_id
HAVING order_count >= 3
