WITH traded AS (
    SELECT symbol, trade_date AS report_date, count(*) AS trades, sum(notional_value) AS notional
    FROM (${archived_trades}) GROUP BY ALL
),
signalled AS (
    SELECT symbol, window_start::DATE AS report_date, count(*) FILTER (is_anomalous) AS anomalies,
           max(abs(price_zscore)) FILTER (is_anomalous) AS peak_zscore
    FROM risk_signals GROUP BY ALL
),
alerted AS (
    SELECT symbol, created_at::DATE AS report_date, count(*) AS alerts,
           count(*) FILTER (severity = 'CRITICAL') AS critical, count(*) FILTER (fintrac_reportable) AS reportable
    FROM aml_alerts GROUP BY ALL
)
SELECT symbol, report_date, symbol IN (SELECT w.symbol FROM watchlist w) AS on_watchlist,
       coalesce(trades, 0) AS trades, coalesce(notional, 0) AS notional, coalesce(anomalies, 0) AS anomalies,
       peak_zscore, coalesce(alerts, 0) AS alerts, coalesce(critical, 0) AS critical_alerts,
       coalesce(reportable, 0) AS reportable_alerts
FROM traded FULL JOIN signalled USING (symbol, report_date) FULL JOIN alerted USING (symbol, report_date)
