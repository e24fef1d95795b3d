SELECT symbol, bar_seconds, time_bucket(to_seconds(bar_seconds), traded_at) AS bar_start,
       first(price ORDER BY trade_time_ms, trade_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY trade_time_ms, trade_id) AS close_price, sum(quantity) AS volume,
       coalesce(sum(quantity) FILTER (NOT is_buyer_maker), 0) AS buy_volume,
       sum(turnover) / sum(quantity) AS vwap, count(*) AS trade_count
FROM (SELECT *, unnest([60, 3600, 86400]) AS bar_seconds FROM (${priced_trades}))
GROUP BY symbol, bar_seconds, bar_start
