SELECT record_id, symbol, trade_id, price, window_start, count(*) OVER w AS trade_count,
       sum(price * quantity) OVER w / nullif(sum(quantity) OVER w, 0) AS vwap,
       CASE WHEN max(price) OVER w > min(price) OVER w
            THEN (price - avg(price) OVER w) / stddev_samp(price) OVER w END AS price_zscore,
       CASE WHEN abs(price_zscore) > 5 THEN 'CRITICAL' ELSE 'HIGH' END AS severity
FROM (
    SELECT DISTINCT *, time_bucket(INTERVAL 30 SECOND, epoch_ms(trade_time_ms)) AS window_start
    FROM (${timely_trades})
)
WINDOW w AS (PARTITION BY symbol, window_start)
QUALIFY abs(price_zscore) > 3
