-- The landed trades with finite figures that arrived within 600 seconds.
SELECT * FROM trade_events
WHERE symbol IS NOT NULL AND isfinite(price) AND isfinite(quantity)
  AND epoch_us(ingested_at) - trade_time_ms * 1000 <= 600000000
