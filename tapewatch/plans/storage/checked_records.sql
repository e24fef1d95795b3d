-- Each landed record once, rounded to the archive's types, with the reason why it cannot be stored, if any.
-- Going through text rounds a double's shortest decimal form.
WITH rounded AS (
    SELECT DISTINCT *, try_cast(price::VARCHAR AS DECIMAL(20, 8)) AS stored_price,
           try_cast(quantity::VARCHAR AS DECIMAL(20, 8)) AS stored_quantity
    FROM trade_events
),
valued AS (
    SELECT *, CASE WHEN abs(price * quantity) < 1e19
                   THEN try_cast(stored_price * stored_quantity AS DECIMAL(20, 2)) END AS stored_notional
    FROM rounded
)
SELECT *,
       CASE WHEN symbol IS NULL OR trade_id IS NULL OR price IS NULL OR quantity IS NULL
                 OR is_buyer_maker IS NULL OR trade_time_ms IS NULL THEN 'null_value'
            WHEN length(symbol) > 20 THEN 'too_long'
            WHEN NOT isfinite(price) OR NOT isfinite(quantity) THEN 'not_finite'
            WHEN stored_notional IS NULL THEN 'overflow' END AS reject_reason
FROM valued
