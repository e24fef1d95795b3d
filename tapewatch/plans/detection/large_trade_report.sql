SELECT symbol, trade_id, trade_date, notional_value, review_threshold,
       CASE WHEN is_buyer_maker THEN 'SELL' ELSE 'BUY' END AS aggressor,
       row_number() OVER (PARTITION BY symbol, trade_date ORDER BY notional_value DESC, trade_id) AS day_rank,
       CASE WHEN day_total > 0 THEN notional_value::DOUBLE / day_total::DOUBLE END AS day_share
FROM (SELECT *, sum(notional_value) OVER (PARTITION BY symbol, trade_date) AS day_total FROM (${archived_trades}))
JOIN watchlist USING (symbol)
WHERE notional_value >= review_threshold
