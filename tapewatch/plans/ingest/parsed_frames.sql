-- Each frame with its typed trade, before the watchlist is applied.
WITH texts AS (
    SELECT *, trade ->> '$.p' AS price_text, trade ->> '$.q' AS quantity_text, trade ->> '$.T' AS time_text,
           trade ->> '$.b' AS buyer_text, trade ->> '$.a' AS seller_text
    FROM (${unwrapped_frames})
)
SELECT *,
       CASE WHEN regexp_full_match(buyer_text, '[+-]?\d+') THEN try_cast(buyer_text AS BIGINT) END AS buyer_order_id,
       CASE WHEN regexp_full_match(seller_text, '[+-]?\d+') THEN try_cast(seller_text AS BIGINT) END AS seller_order_id
FROM (${typed_trades})
