WITH activity AS (
    SELECT symbol, time_bucket(INTERVAL 1 HOUR, traded_at) AS hour_start, count(*) AS trade_count,
           sum(notional_value) AS notional
    FROM (${archived_trades})
    GROUP BY symbol, hour_start
),
aged AS (
    SELECT *, least(7, hour_start::DATE - min(hour_start::DATE) OVER (PARTITION BY symbol))::INT AS baseline_days
    FROM activity
),
compared AS (
    SELECT *, (SELECT coalesce(sum(e.notional), 0)::DOUBLE FROM activity e
               WHERE e.symbol = a.symbol AND hour(e.hour_start) = hour(a.hour_start)
                 AND a.hour_start::DATE - e.hour_start::DATE BETWEEN 1 AND 7
              ) / nullif(baseline_days, 0) AS baseline_notional
    FROM aged a
)
SELECT *, CASE WHEN baseline_notional > 0 THEN notional / baseline_notional END AS activity_ratio FROM compared
