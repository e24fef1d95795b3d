SELECT symbol, trade_id, price, quantity, notional_value, is_buyer_maker, trade_time_ms,
       trade_time_iso::TIMESTAMP AS trade_time_iso, ingested_at::TIMESTAMP AS ingested_at, false AS is_new
FROM raw_trades
UNION ALL
SELECT symbol, trade_id, stored_price, stored_quantity, stored_notional, is_buyer_maker, trade_time_ms,
       epoch_ms(trade_time_ms), ingested_at::TIMESTAMP, true
FROM (${checked_records}) ANTI JOIN raw_trades USING (symbol, trade_id)
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY ingested_at, record_id) = 1
