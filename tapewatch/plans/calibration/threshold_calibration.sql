WITH scored AS (
    SELECT symbol, window_seconds, time_bucket(to_seconds(window_seconds), traded_at) AS slot,
           CASE WHEN max(price) OVER w > min(price) OVER w
                THEN abs(price - avg(price) OVER w) / stddev_samp(price) OVER w ELSE 0 END AS score
    FROM (SELECT *, unnest([30, 60, 300]) AS window_seconds FROM (${archived_trades}))
    WINDOW w AS (PARTITION BY symbol, window_seconds, time_bucket(to_seconds(window_seconds), traded_at))
)
SELECT symbol, window_seconds, threshold, count(*) AS trades, count(DISTINCT slot) AS windows,
       count(*) FILTER (score > threshold) AS flagged_trades,
       count(DISTINCT slot) FILTER (score > threshold) AS flagged_windows
FROM (SELECT *, unnest([3, 4, 5]) AS threshold FROM scored)
GROUP BY symbol, window_seconds, threshold
