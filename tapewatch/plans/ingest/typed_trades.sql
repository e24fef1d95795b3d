-- The rows of `texts` with their values typed, and whether they make a valid trade.
SELECT *,
       CASE WHEN regexp_full_match(id_text, '[+-]?\d+') THEN try_cast(id_text AS BIGINT) END AS trade_id,
       CASE WHEN regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(price_text AS DOUBLE) END AS price,
       CASE WHEN regexp_full_match(quantity_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(quantity_text AS DOUBLE) END AS quantity,
       CASE WHEN regexp_full_match(time_text, '[+-]?\d+') THEN try_cast(time_text AS BIGINT) END AS trade_time_ms,
       CASE trade ->> '$.m' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_buyer_maker,
       coalesce(symbol IS NOT NULL AND trade_id IS NOT NULL AND isfinite(price) AND isfinite(quantity)
                AND trade_time_ms BETWEEN 0 AND 253402300799999 AND is_buyer_maker IS NOT NULL, false) AS is_valid
FROM (SELECT *, trade ->> '$.s' AS symbol, trade ->> '$.t' AS id_text FROM texts)
