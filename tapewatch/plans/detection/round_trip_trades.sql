WITH trades AS (${priced_trades})
SELECT t.symbol, t.trade_id, p.trade_id AS partner_trade_id, t.quantity, t.trade_time_ms - p.trade_time_ms AS gap_ms,
       t.price - p.price AS price_change
FROM trades t JOIN trades p
    ON p.symbol = t.symbol AND p.quantity = t.quantity AND p.is_buyer_maker <> t.is_buyer_maker
   AND (p.trade_time_ms, p.trade_id) < (t.trade_time_ms, t.trade_id) AND t.trade_time_ms - p.trade_time_ms <= 5000
QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY p.trade_time_ms DESC, p.trade_id DESC) = 1
