WITH scores AS (
    SELECT DISTINCT record_id, upper(symbol) AS symbol, is_anomalous,
           time_bucket(INTERVAL 1 HOUR, computed_at::TIMESTAMP) AS hour_start,
           CASE WHEN price_zscore < -3 THEN 0 WHEN price_zscore < -1 THEN 1 WHEN price_zscore < 1 THEN 2
                WHEN price_zscore < 3 THEN 3 ELSE 4 END AS own_bin
    FROM signal_events
    WHERE symbol IS NOT NULL AND isfinite(price_zscore)
),
bins AS (
    SELECT symbol, hour_start, bin, count(*) AS signals, count(*) FILTER (own_bin = bin) AS members,
           count(*) FILTER (is_anomalous) / count(*) AS anomaly_rate
    FROM (SELECT *, unnest(range(5)) AS bin FROM scores)
    GROUP BY symbol, hour_start, bin
),
shares AS (
    SELECT *, sum(signals) OVER w AS earlier, (members + 0.5) / (signals + 2.5)::DOUBLE AS current_share,
           (sum(members) OVER w + 0.5) / (earlier + 2.5)::DOUBLE AS usual_share
    FROM bins
    WINDOW w AS (PARTITION BY symbol, bin ORDER BY hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT symbol, hour_start, signals, coalesce(earlier, 0)::BIGINT AS baseline_signals,
       sum((current_share - usual_share) * ln(current_share / usual_share)) AS stability_index, anomaly_rate
FROM shares
GROUP BY ALL
