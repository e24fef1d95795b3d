SELECT symbol, window_start, count(*) AS signals, min(computed_at) AS first_computed_at,
       max(abs(price_zscore)) AS peak_zscore, coalesce(peak_zscore > 5, false) AS is_critical
FROM (${stored_signals}) s
WHERE is_anomalous AND NOT EXISTS (
    SELECT 1 FROM aml_alerts a
    WHERE a.symbol = s.symbol AND epoch_us(created_at) - epoch_us(window_start) BETWEEN 0 AND 600000000
)
GROUP BY symbol, window_start
