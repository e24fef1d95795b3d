SELECT symbol, window_start, trade_count, volume, count(*) OVER w AS baseline_windows,
       avg(volume) OVER w AS baseline_volume, volume / baseline_volume AS volume_ratio
FROM (${window_summaries})
WINDOW w AS (
    PARTITION BY symbol ORDER BY window_start
    RANGE BETWEEN INTERVAL 1800 SECOND PRECEDING AND INTERVAL 30 SECOND PRECEDING
)
QUALIFY baseline_windows >= 3 AND volume * baseline_windows > 5 * sum(volume) OVER w
