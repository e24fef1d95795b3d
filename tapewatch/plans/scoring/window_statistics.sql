SELECT symbol, window_start, window_end, sum(price * quantity) / nullif(sum(quantity), 0) AS vwap,
       avg(price) AS price_mean, stddev_samp(price) * (max(price) > min(price))::INT AS price_stddev,
       avg(quantity) AS volume_mean, stddev_samp(quantity) * (max(quantity) > min(quantity))::INT AS volume_stddev,
       sum(quantity) AS total_volume, count(*) AS trade_count
FROM (${windowed_records})
WHERE symbol IS NOT NULL
GROUP BY symbol, window_start, window_end
