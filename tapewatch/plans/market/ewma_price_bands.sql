WITH RECURSIVE closes AS MATERIALIZED (
    SELECT symbol, window_start, close_price, row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS step
    FROM (${window_summaries})
),
smoothed AS (
    SELECT *, close_price::DOUBLE AS smoothed_price, 0::DOUBLE AS spread FROM closes WHERE step = 1
    UNION ALL
    SELECT c.*, s.smoothed_price + 0.1 * (c.close_price - s.smoothed_price),
           0.9 * (s.spread + 0.1 * pow(c.close_price - s.smoothed_price, 2))
    FROM smoothed s JOIN closes c ON c.symbol = s.symbol AND c.step = s.step + 1
)
SELECT symbol, window_start, close_price, smoothed_price, smoothed_price - 3 * sqrt(spread) AS lower_band,
       smoothed_price + 3 * sqrt(spread) AS upper_band
FROM smoothed
