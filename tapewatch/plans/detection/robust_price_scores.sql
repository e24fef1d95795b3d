WITH centred AS (
    SELECT symbol, trade_id, window_start, price, median(price::DOUBLE) OVER w AS median_price
    FROM (${priced_trades})
    WINDOW w AS (PARTITION BY symbol, window_start)
    QUALIFY count(*) OVER w >= 5
)
SELECT *, median(abs(price - median_price)) OVER (PARTITION BY symbol, window_start) AS median_deviation,
       0.6745 * (price - median_price) / nullif(median_deviation, 0) AS robust_zscore
FROM centred
QUALIFY abs(robust_zscore) > 3.5
