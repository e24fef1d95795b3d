SELECT symbol, trade_id, record_id, price, quantity, trade_time_ms, is_buyer_maker,
       ingested_at::TIMESTAMP AS ingested_at
FROM trade_events
WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY ingested_at, record_id) = 1
