SELECT s.record_id AS signal_record_id, t.record_id AS trade_record_id, s.symbol, s.trade_id, severity,
       epoch_us(computed_at) - epoch_us(ingested_at) AS latency_us
FROM (SELECT DISTINCT * FROM signal_events) s LEFT JOIN (SELECT DISTINCT * FROM trade_events) t
    ON t.symbol = s.symbol AND t.trade_id = s.trade_id
   AND epoch_us(computed_at) - epoch_us(ingested_at) BETWEEN 0 AND 120000000
