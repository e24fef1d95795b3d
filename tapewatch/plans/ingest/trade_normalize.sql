SELECT frame_id, 'trade' AS event_type, symbol, trade_id, price, quantity, price * quantity AS notional_value,
       buyer_order_id, seller_order_id, trade_time_ms, epoch_ms(trade_time_ms) AS trade_time_iso, is_buyer_maker,
       received_at::TIMESTAMP AS ingested_at
FROM (${parsed_frames})
WHERE is_valid
