SELECT window_start, count(DISTINCT symbol) AS symbol_count, list(DISTINCT symbol ORDER BY symbol) AS symbols,
       count(DISTINCT symbol) FILTER (price_zscore > 0) AS symbols_up,
       count(DISTINCT symbol) FILTER (price_zscore < 0) AS symbols_down, max(abs(price_zscore)) AS peak_zscore
FROM (${stored_signals})
WHERE is_anomalous
GROUP BY window_start
HAVING symbol_count >= 3
