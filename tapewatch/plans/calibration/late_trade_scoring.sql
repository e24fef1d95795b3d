WITH records AS (
    SELECT DISTINCT record_id, symbol, trade_id, price,
           time_bucket(INTERVAL 30 SECOND, epoch_ms(trade_time_ms)) AS window_start,
           time_bucket(INTERVAL 30 SECOND, ingested_at::TIMESTAMP) AS batch_start
    FROM trade_events
    WHERE symbol IS NOT NULL AND trade_time_ms IS NOT NULL AND isfinite(price) AND isfinite(quantity)
),
scored AS (
    SELECT * EXCLUDE (price), count(*) OVER w AS window_trades, count(*) OVER b AS batch_trades,
           CASE WHEN max(price) OVER w > min(price) OVER w
                THEN (price - avg(price) OVER w) / stddev_samp(price) OVER w ELSE 0 END AS window_zscore,
           CASE WHEN max(price) OVER b > min(price) OVER b
                THEN (price - avg(price) OVER b) / stddev_samp(price) OVER b ELSE 0 END AS batch_zscore
    FROM records
    WINDOW w AS (PARTITION BY symbol, window_start), b AS (PARTITION BY symbol, window_start, batch_start)
)
SELECT *, CASE WHEN abs(window_zscore) > 3 AND abs(batch_zscore) <= 3 THEN 'missed'
               WHEN abs(window_zscore) <= 3 AND abs(batch_zscore) > 3 THEN 'false_alarm'
               ELSE 'agreed' END AS verdict
FROM scored
WHERE batch_start > window_start
