SELECT message_id, coalesce(json_type(j) = 'OBJECT', false) AS is_decoded,
       j ->> '$.event_type' AS event_type,
       j ->> '$.symbol' AS symbol,
       CASE WHEN json_type(j, '$.trade_id') LIKE '%INT' THEN try_cast(j ->> '$.trade_id' AS BIGINT) END AS trade_id,
       CASE WHEN json_type(j, '$.price') <> 'VARCHAR' THEN try_cast(j ->> '$.price' AS DOUBLE) END AS price,
       CASE WHEN json_type(j, '$.quantity') <> 'VARCHAR' THEN try_cast(j ->> '$.quantity' AS DOUBLE) END AS quantity,
       CASE WHEN json_type(j, '$.notional_value') <> 'VARCHAR'
            THEN try_cast(j ->> '$.notional_value' AS DOUBLE) END AS notional_value,
       CASE WHEN json_type(j, '$.is_buyer_maker') = 'BOOLEAN'
            THEN (j ->> '$.is_buyer_maker') = 'true' END AS is_buyer_maker,
       CASE WHEN json_type(j, '$.trade_time_ms') LIKE '%INT'
            THEN try_cast(j ->> '$.trade_time_ms' AS BIGINT) END AS trade_time_ms,
       j ->> '$.trade_time_iso' AS trade_time_iso,
       j ->> '$.ingested_at' AS ingested_at
FROM (SELECT message_id, CASE WHEN json_valid(message_value) THEN message_value::JSON END AS j FROM trade_messages)
