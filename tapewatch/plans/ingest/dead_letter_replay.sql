WITH refused AS (SELECT * FROM (${parsed_frames}) WHERE NOT is_valid),
texts AS (
    SELECT frame_id, trade, time_text IS NULL AS time_repaired,
           contains(price_text || quantity_text, ',') AS number_repaired,
           replace(price_text, ',', '') AS price_text, replace(quantity_text, ',', '') AS quantity_text,
           coalesce(time_text, trade ->> '$.E') AS time_text
    FROM refused
)
SELECT frame_id, symbol, trade_id, price, quantity, trade_time_ms, is_buyer_maker, time_repaired, number_repaired
FROM (${typed_trades})
WHERE is_valid
