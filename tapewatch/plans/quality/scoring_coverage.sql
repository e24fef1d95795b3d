WITH trades AS (
    SELECT upper(symbol) AS symbol, trade_id, arg_min(trade_time_ms, record_id) AS trade_time_ms
    FROM trade_events
    WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND trade_time_ms IS NOT NULL
    GROUP BY 1, 2
),
verdicts AS (
    SELECT upper(symbol) AS symbol, trade_id, count(DISTINCT record_id) AS signals, count(DISTINCT severity) AS grades
    FROM signal_events
    GROUP BY 1, 2
)
SELECT symbol, date_trunc('hour', epoch_ms(trade_time_ms)) AS hour_start, count(*) AS trades,
       count(*) FILTER (signals IS NULL) AS unscored, count(*) FILTER (signals > 1) AS rescored,
       count(*) FILTER (grades > 1) AS conflicting,
       min(trade_time_ms) FILTER (signals IS NULL) AS first_unscored_ms,
       max(trade_time_ms) FILTER (signals IS NULL) AS last_unscored_ms
FROM trades LEFT JOIN verdicts USING (symbol, trade_id)
GROUP BY ALL
