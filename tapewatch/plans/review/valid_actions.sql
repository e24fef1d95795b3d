-- Each action that names an alert and a real status, once.
SELECT DISTINCT * REPLACE (upper(new_status) AS new_status, acted_at::TIMESTAMP AS acted_at)
FROM alert_actions
WHERE alert_id IS NOT NULL AND upper(new_status) IN ('OPEN', 'UNDER_REVIEW', 'ESCALATED', 'STR_FILED', 'CLOSED')
