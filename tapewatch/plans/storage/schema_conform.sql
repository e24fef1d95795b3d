SELECT record_id, symbol, trade_id, CASE WHEN reject_reason IS NULL THEN stored_price END AS price,
       CASE WHEN reject_reason IS NULL THEN stored_quantity END AS quantity,
       CASE WHEN reject_reason IS NULL THEN stored_notional END AS notional_value, reject_reason
FROM (${checked_records})
