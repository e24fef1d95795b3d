SELECT symbol, count(*) AS windows, CASE WHEN max(x) > min(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN max(x) > min(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN max(x) > min(x) AND max(y) > min(y) THEN regr_r2(y, x) END AS r_squared
FROM (
    SELECT symbol, (buy_volume - sell_volume)::DOUBLE / volume::DOUBLE AS x,
           10000 * ln(close_price::DOUBLE / open_price::DOUBLE) AS y
    FROM (${window_summaries})
    WHERE trade_count >= 2
)
GROUP BY symbol
HAVING windows >= 5
