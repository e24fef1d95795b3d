SELECT message_id AS record_id, event_type, symbol, trade_id, price, quantity, notional_value,
       CASE WHEN json_type(j, '$.buyer_order_id') LIKE '%INT'
            THEN try_cast(j ->> '$.buyer_order_id' AS BIGINT) END AS buyer_order_id,
       CASE WHEN json_type(j, '$.seller_order_id') LIKE '%INT'
            THEN try_cast(j ->> '$.seller_order_id' AS BIGINT) END AS seller_order_id,
       trade_time_ms, trade_time_iso, is_buyer_maker,
       coalesce(CASE WHEN regexp_full_match(ingested_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                     THEN try_cast(ingested_at AS TIMESTAMPTZ) END, appended_at)::TIMESTAMP AS ingested_at
FROM (${trade_decode})
JOIN (SELECT *, CASE WHEN json_valid(message_value) THEN message_value::JSON END AS j FROM trade_messages)
USING (message_id)
WHERE is_decoded
