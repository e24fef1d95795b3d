SELECT symbol, trade_id, window_start, count(*) OVER peers AS peer_count, avg(price) OVER peers AS peer_mean,
       CASE WHEN max(price) OVER peers > min(price) OVER peers
            THEN (price - peer_mean) / stddev_samp(price) OVER peers END AS peer_zscore
FROM (${priced_trades})
WINDOW peers AS (
    PARTITION BY symbol, window_start ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
