WITH rota AS (
    SELECT list(DISTINCT reviewed_by ORDER BY reviewed_by) AS officers
    FROM aml_alerts
    WHERE reviewed_by IS NOT NULL AND reviewed_at >= (SELECT max(reviewed_at) FROM aml_alerts) - INTERVAL 168 HOUR
),
queue AS (
    SELECT id, alert_id,
           row_number() OVER (ORDER BY severity = 'CRITICAL' DESC, fintrac_reportable IS TRUE DESC, created_at, id)
               AS queue_position
    FROM aml_alerts
    WHERE status = 'OPEN'
)
SELECT *, (SELECT officers[(queue_position - 1) % len(officers) + 1] FROM rota) AS assigned_to FROM queue
