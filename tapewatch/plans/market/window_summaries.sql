-- The priced trades of each symbol and 30-second window, summed up.
SELECT symbol, window_start, count(*) AS trade_count, sum(quantity) AS volume,
       coalesce(sum(quantity) FILTER (NOT is_buyer_maker), 0) AS buy_volume,
       coalesce(sum(quantity) FILTER (is_buyer_maker), 0) AS sell_volume,
       first(price ORDER BY trade_time_ms, trade_id) AS open_price,
       last(price ORDER BY trade_time_ms, trade_id) AS close_price,
       10000 * (max(price) - min(price))::DOUBLE / min(price)::DOUBLE AS price_range_bps
FROM (${priced_trades})
GROUP BY symbol, window_start
