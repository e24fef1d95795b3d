SELECT symbol, window_start, count(*) AS trade_count, sum(quantity) AS total_volume,
       sum(turnover) / nullif(sum(quantity), 0) AS vwap, avg(price) AS price_mean, stddev_samp(price) AS price_stddev,
       CASE WHEN bool_and(is_late) THEN 'inserted' WHEN bool_or(is_late) THEN 'revised' ELSE 'untouched' END
           AS last_change
FROM (SELECT *, epoch_us(ingested_at) - trade_time_ms * 1000 > 30000000 AS is_late FROM (${archived_trades}))
GROUP BY symbol, window_start
