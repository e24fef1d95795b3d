-- Each usable message with the statistics and scores of its batch, symbol and window.
SELECT *, count(*) OVER w AS trade_count, sum(quantity) OVER w AS total_volume,
       sum(price * quantity) OVER w / nullif(sum(quantity) OVER w, 0) AS vwap,
       CASE WHEN max(price) OVER w > min(price) OVER w
            THEN (price - avg(price) OVER w) / stddev_samp(price) OVER w ELSE 0 END AS price_zscore,
       CASE WHEN max(quantity) OVER w > min(quantity) OVER w
            THEN (quantity - avg(quantity) OVER w) / stddev_samp(quantity) OVER w ELSE 0 END AS volume_zscore
FROM (
    SELECT *, time_bucket(INTERVAL 30 SECOND, epoch_ms(trade_time_ms)) AS window_start,
           time_bucket(INTERVAL 30 SECOND, appended_at::TIMESTAMP) AS batch_start
    FROM (${trade_decode}) JOIN trade_messages USING (message_id)
    WHERE symbol IS NOT NULL AND trade_time_ms IS NOT NULL AND isfinite(price) AND isfinite(quantity)
)
WINDOW w AS (PARTITION BY batch_start, symbol, window_start)
