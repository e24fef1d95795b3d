SELECT record_id, symbol, trade_id, price, count(*) OVER w::INT AS baseline_count, avg(price) OVER w AS baseline_mean,
       CASE WHEN max(price) OVER w > min(price) OVER w
            THEN (price - baseline_mean) / stddev_samp(price) OVER w END AS price_zscore,
       CASE WHEN abs(price_zscore) > 5 THEN 'CRITICAL' ELSE 'HIGH' END AS severity
FROM (SELECT DISTINCT * FROM trade_events WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0)
WINDOW w AS (PARTITION BY symbol ORDER BY ingested_at, record_id ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_count >= 20 AND abs(price_zscore) > 3
