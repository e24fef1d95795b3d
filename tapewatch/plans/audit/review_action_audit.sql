WITH alerts AS (
    SELECT * FROM aml_alerts QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY id) = 1
),
judged AS (
    SELECT DISTINCT action_id, alert_id, actor, acted_at, upper(new_status) AS status, a.status AS stored_status,
           CASE WHEN a.id IS NULL THEN 'unknown_alert'
                WHEN coalesce(upper(new_status), '') NOT IN ('OPEN', 'UNDER_REVIEW', 'ESCALATED', 'STR_FILED', 'CLOSED')
                THEN 'unknown_status'
                WHEN acted_at <= reviewed_at THEN 'stale' END AS refusal
    FROM alert_actions LEFT JOIN alerts a USING (alert_id)
)
SELECT action_id, CASE WHEN refusal IS NULL THEN 'ALERT_STATUS_CHANGE' ELSE 'ALERT_ACTION_REFUSED' END AS event_type,
       alert_id, coalesce(actor, 'unknown') AS actor, status,
       CASE WHEN refusal IS NULL THEN coalesce(lag(status) OVER in_turn, stored_status) END AS previous_status,
       refusal, acted_at::TIMESTAMP AS created_at
FROM judged
WINDOW in_turn AS (PARTITION BY alert_id, refusal ORDER BY acted_at, action_id)
