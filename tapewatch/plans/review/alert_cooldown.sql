WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT id, symbol, alert_type, {'id': id, 'us': epoch_us(created_at), 'critical': severity = 'CRITICAL'} AS own,
           row_number() OVER (PARTITION BY symbol, alert_type ORDER BY created_at, id) AS step
    FROM aml_alerts
),
walk AS (
    SELECT *, own AS leader FROM numbered WHERE step = 1
    UNION ALL
    SELECT n.*, CASE WHEN n.own.us - w.leader.us >= 300000000 OR (n.own.critical AND NOT w.leader.critical)
                     THEN n.own ELSE w.leader END
    FROM walk w JOIN numbered n ON n.symbol = w.symbol AND n.alert_type = w.alert_type AND n.step = w.step + 1
)
SELECT id, symbol, alert_type, leader.id <> id AS is_suppressed, leader.id AS lead_id FROM walk
