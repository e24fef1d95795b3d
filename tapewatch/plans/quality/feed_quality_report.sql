WITH records AS (
    SELECT *, count(*) AS copies, epoch_us(ingested_at) - trade_time_ms * 1000 AS delay_us
    FROM trade_events
    GROUP BY ALL
),
compared AS (
    SELECT *, record_id > min(record_id) OVER (PARTITION BY symbol, trade_id) AS is_later_copy,
           nullif(epoch_us(ingested_at) - epoch_us(lag(ingested_at) OVER (ORDER BY ingested_at)), 0) AS wait_us
    FROM records
)
SELECT time_bucket(INTERVAL 1 HOUR, ingested_at::TIMESTAMP) AS hour_start, count(*) AS records,
       sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (is_later_copy AND symbol IS NOT NULL AND trade_id IS NOT NULL) AS resent,
       count(*) FILTER (symbol IS NULL OR trade_id IS NULL OR price IS NULL OR quantity IS NULL
                        OR trade_time_ms IS NULL OR is_buyer_maker IS NULL) AS incomplete,
       count(*) FILTER (NOT isfinite(price) OR NOT isfinite(quantity) OR price <= 0 OR quantity <= 0) AS bad_numbers,
       count(*) FILTER (delay_us > 30000000) AS late, count(*) FILTER (delay_us < 0) AS early,
       max(wait_us) AS longest_silence_us
FROM compared
GROUP BY hour_start
