WITH RECURSIVE passes AS (
    SELECT symbol, window_start, price, quantity, turnover, 0 AS pass FROM (${priced_trades})
    UNION ALL
    SELECT symbol, window_start, price, quantity, turnover, pass + 1
    FROM passes
    WHERE pass < 5
    WINDOW w AS (PARTITION BY symbol, window_start)
    QUALIFY max(price) OVER w = min(price) OVER w OR abs(price - avg(price) OVER w) <= 3 * stddev_samp(price) OVER w
),
baselines AS (
    SELECT symbol, window_start, pass, count(*) AS remaining, avg(price) AS mean_price,
           stddev_samp(price) AS deviation, sum(turnover) / sum(quantity) AS vwap
    FROM passes
    GROUP BY symbol, window_start, pass
)
SELECT symbol, window_start, max(remaining) AS trade_count, max(remaining) - min(remaining) AS removed_trades,
       (count(DISTINCT remaining) - 1)::INT AS rounds, max(mean_price) FILTER (pass = 5) AS clean_mean,
       max(deviation) FILTER (pass = 5) AS clean_stddev, max(vwap) FILTER (pass = 5) AS clean_vwap
FROM baselines
GROUP BY symbol, window_start
