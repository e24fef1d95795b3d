WITH decoded AS (
    SELECT m.* REPLACE (coalesce(message_key, '') AS message_key), trade_time_ms,
           CASE WHEN is_decoded THEN CASE WHEN json_type(message_value, '$.symbol') = 'VARCHAR' THEN symbol END END
               AS symbol
    FROM trade_messages m JOIN (${trade_decode}) USING (message_id)
),
lagged AS (
    SELECT *, max(trade_time_ms) OVER (PARTITION BY message_key, topic_partition ORDER BY appended_at, message_id)
              - trade_time_ms AS lag_ms
    FROM decoded
)
SELECT message_key, count(*) AS messages, count(DISTINCT topic_partition) AS partition_count,
       count(*) - count(trade_time_ms) AS untimed, count(*) FILTER (symbol <> message_key) AS wrong_key,
       count(*) FILTER (lag_ms > 0) AS out_of_order, coalesce(max(lag_ms), 0) AS worst_lag_ms
FROM lagged
GROUP BY message_key
