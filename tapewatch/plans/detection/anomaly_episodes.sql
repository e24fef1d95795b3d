WITH anomalous AS (
    SELECT symbol, window_start, max(window_end) AS window_end, count(*) AS signals, max(abs(price_zscore)) AS peak,
           coalesce(window_start > lag(window_start) OVER (PARTITION BY symbol ORDER BY window_start)
                                   + INTERVAL 300 SECOND, true) AS begins
    FROM (${stored_signals})
    WHERE is_anomalous
    GROUP BY symbol, window_start
)
SELECT symbol, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS windows,
       sum(signals)::BIGINT AS signals, max(peak) AS peak_zscore,
       CASE WHEN peak_zscore > 5 THEN 'CRITICAL' ELSE 'HIGH' END AS severity
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY symbol ORDER BY window_start) AS episode FROM anomalous)
GROUP BY symbol, episode
