WITH trades AS (
    SELECT w.symbol, trade_id, trade_time_ms, price, quantity, notional_value, review_threshold
    FROM (${trade_normalize}) t JOIN watchlist w ON w.symbol = upper(t.symbol)
    QUALIFY row_number() OVER (PARTITION BY w.symbol, trade_id ORDER BY frame_id) = 1
),
scored AS (
    SELECT *, CASE WHEN max(price) OVER w > min(price) OVER w
                   THEN (price - avg(price) OVER w) / stddev_samp(price) OVER w ELSE 0 END AS price_zscore
    FROM trades
    WINDOW w AS (PARTITION BY symbol, trade_time_ms // 30000)
)
SELECT * EXCLUDE (review_threshold), CASE WHEN abs(price_zscore) > 5 THEN 'CRITICAL' ELSE 'HIGH' END AS severity,
       coalesce(notional_value >= review_threshold, false) AS regulatory_threshold_breached,
       regulatory_threshold_breached OR severity = 'CRITICAL' AS fintrac_reportable, 'OPEN' AS status
FROM scored
WHERE abs(price_zscore) > 3
