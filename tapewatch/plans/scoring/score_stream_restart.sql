SELECT time_bucket(INTERVAL 30 SECOND, m.appended_at::TIMESTAMP) AS batch_start, count(*) AS messages,
       count(*) - count(s.message_id) AS rejected, count(s.message_id) AS signals,
       count(*) FILTER (abs(price_zscore) > 3) AS anomalies
FROM trade_messages m LEFT JOIN (${scored_messages}) s ON s.message_id = m.message_id
GROUP BY 1
