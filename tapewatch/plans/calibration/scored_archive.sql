-- Each archived trade with its price's z-score in its 30-second window.
SELECT *, CASE WHEN max(price) OVER w > min(price) OVER w
               THEN (price - avg(price) OVER w) / stddev_samp(price) OVER w ELSE 0 END AS price_zscore
FROM (${archived_trades})
WINDOW w AS (PARTITION BY symbol, window_start)
