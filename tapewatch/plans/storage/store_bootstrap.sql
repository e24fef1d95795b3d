WITH offered AS (
    SELECT 'raw_trades' AS store_name, ingested_at AS recorded_at, length(symbol) > 20 AS is_refused FROM raw_trades
    UNION ALL
    SELECT 'risk_signals', computed_at, length(symbol) > 20 FROM risk_signals
    UNION ALL
    SELECT 'aml_alerts', created_at,
           greatest(length(symbol), length(severity), length(status)) > 20 OR length(alert_type) > 50
           OR greatest(0, length(report_reference_id), length(reviewed_by)) > 100
    FROM aml_alerts
    UNION ALL
    SELECT 'compliance_audit_log', created_at, length(event_type) > 50 OR length(actor) > 100
    FROM compliance_audit_log
),
stores (store_name, seeded_rows) AS (
    VALUES ('raw_trades', 0::BIGINT), ('risk_signals', 0), ('aml_alerts', 0), ('compliance_audit_log', 1)
)
SELECT store_name, count(*) FILTER (NOT is_refused) + seeded_rows AS row_count, seeded_rows,
       count(*) FILTER (is_refused) AS refused_rows,
       max(recorded_at::TIMESTAMP) FILTER (NOT is_refused) AS newest_imported_at
FROM stores LEFT JOIN offered USING (store_name)
GROUP BY store_name, seeded_rows
