WITH sizes AS (
    SELECT symbol, window_start, least(count(*) FILTER (is_buyer_maker), count(*) FILTER (NOT is_buyer_maker)) AS pairs
    FROM (${priced_trades})
    GROUP BY symbol, window_start, quantity
)
SELECT symbol, window_start, trade_count, buy_volume, sell_volume, sum(pairs)::BIGINT AS mirrored_pairs,
       price_range_bps
FROM (${window_summaries}) JOIN sizes USING (symbol, window_start)
WHERE trade_count >= 10 AND 20 * abs(buy_volume - sell_volume) <= volume
GROUP BY ALL
