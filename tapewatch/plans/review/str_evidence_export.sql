WITH traded AS (
    SELECT a.id, alert_id, a.symbol, created_at, count(trade_id) AS trade_count,
           coalesce(sum(notional_value), 0) AS notional, min(price) AS low_price, max(price) AS high_price,
           coalesce(list(trade_id ORDER BY notional_value DESC, trade_id) FILTER (trade_id IS NOT NULL), [])[1:5]
               AS largest_trade_ids
    FROM (${stored_alerts}) a LEFT JOIN raw_trades t
        ON t.symbol = a.symbol AND epoch_us(created_at) - trade_time_ms * 1000 BETWEEN 0 AND 299999999
    WHERE fintrac_reportable
    GROUP BY a.id, alert_id, a.symbol, created_at
)
SELECT *,
       (SELECT count(*) FROM risk_signals s
        WHERE s.symbol = a.symbol AND epoch_us(a.created_at) - epoch_us(window_end) BETWEEN 0 AND 299999999
       ) AS signal_count,
       (SELECT coalesce(list(e.id ORDER BY e.created_at, e.id), []) FROM compliance_audit_log e
        WHERE e.alert_id = a.alert_id) AS audit_ids
FROM traded a
