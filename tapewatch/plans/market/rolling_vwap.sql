SELECT symbol, trade_id, trade_time_ms, price, count(*) OVER w AS lookback_trades,
       sum(quantity) OVER w AS lookback_volume, sum(turnover) OVER w / sum(quantity) OVER w AS vwap
FROM (${priced_trades})
WINDOW w AS (PARTITION BY symbol ORDER BY trade_time_ms RANGE BETWEEN 299999 PRECEDING AND CURRENT ROW)
