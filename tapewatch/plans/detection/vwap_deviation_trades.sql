SELECT symbol, trade_id, window_start, price, sum(turnover) OVER w / sum(quantity) OVER w AS vwap,
       10000 * (price - vwap) / vwap AS deviation_bps, count(*) OVER w AS window_trades
FROM (${priced_trades})
WINDOW w AS (PARTITION BY symbol, window_start)
QUALIFY abs(deviation_bps) > 50
