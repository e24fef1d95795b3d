SELECT symbol AS message_key, row_number() OVER (PARTITION BY symbol ORDER BY trade_time_ms, trade_id) AS key_position,
       'trade' AS event_type, trade_id, price::DOUBLE AS price, quantity::DOUBLE AS quantity,
       notional_value::DOUBLE AS notional_value, trade_time_ms,
       replace(strftime(trade_time_iso::TIMESTAMP, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS trade_time_iso,
       is_buyer_maker,
       replace(strftime(ingested_at::TIMESTAMP, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS ingested_at
FROM raw_trades
