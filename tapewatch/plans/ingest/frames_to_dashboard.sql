WITH trades AS (
    SELECT *, time_bucket(INTERVAL 30 SECOND, ingested_at::TIMESTAMP) AS batch_start
    FROM (${trade_normalize})
    WHERE upper(symbol) IN (SELECT symbol FROM watchlist)
),
signals AS (
    SELECT *, sum(price * quantity) OVER w / nullif(sum(quantity) OVER w, 0) AS vwap,
           CASE WHEN max(price) OVER w > min(price) OVER w
                THEN (price - avg(price) OVER w) / stddev_samp(price) OVER w ELSE 0 END AS zscore
    FROM trades
    WINDOW w AS (PARTITION BY batch_start, symbol, trade_time_ms // 30000)
)
SELECT w.symbol,
       coalesce(max(batch_start) + INTERVAL 300 SECOND > (SELECT max(batch_start) FROM signals), false) AS is_live,
       last(s.vwap ORDER BY batch_start, frame_id) AS vwap, last(s.zscore ORDER BY batch_start, frame_id) AS zscore,
       count(frame_id) AS signals,
       count(DISTINCT (s.symbol, trade_id)) FILTER (frame_id IS NOT NULL) AS trades,
       count(DISTINCT (s.symbol, trade_id)) FILTER (abs(s.zscore) > 3) AS alerts,
       (SELECT count(*) FROM signals WHERE abs(zscore) > 3) AS active_alerts
FROM watchlist w LEFT JOIN signals s ON upper(s.symbol) = w.symbol
GROUP BY w.symbol
