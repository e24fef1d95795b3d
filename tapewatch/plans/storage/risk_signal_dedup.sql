WITH compared AS (
    SELECT *, min(computed_at) OVER w AS earliest, first_value(id) OVER (w ORDER BY computed_at, id) AS first_id,
           count(*) OVER w - count(*) OVER (w ORDER BY computed_at) AS later_rows
    FROM (${stored_signals})
    WINDOW w AS (PARTITION BY symbol, window_start, window_end, vwap, price_zscore, volume_zscore, trade_count,
                              total_volume, anomaly_score, is_anomalous)
)
SELECT * EXCLUDE (earliest, first_id, later_rows), CASE WHEN id = first_id THEN later_rows ELSE 0 END AS replays
FROM compared
WHERE computed_at = earliest
