WITH logged AS (
    SELECT alert_id, id AS event_id,
           CASE WHEN json_type(members, '$.status') = 'VARCHAR' THEN members ->> '$.status' END AS logged_status
    FROM (${audit_events})
    WHERE event_type = 'ALERT_STATUS_CHANGE'
    QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY created_at DESC, id DESC) = 1
),
checks AS (
    SELECT *, unnest(['not_logged', 'status_differs', 'no_reviewer', 'no_reference']) AS finding
    FROM aml_alerts LEFT JOIN logged USING (alert_id)
    WHERE status IN ('UNDER_REVIEW', 'ESCALATED', 'STR_FILED', 'CLOSED')
)
SELECT id, finding, alert_id, status, logged_status
FROM checks
WHERE CASE finding WHEN 'not_logged' THEN event_id IS NULL
                   WHEN 'status_differs' THEN event_id IS NOT NULL AND logged_status IS DISTINCT FROM status
                   WHEN 'no_reviewer' THEN reviewed_by IS NULL OR reviewed_at IS NULL
                   ELSE status = 'STR_FILED' AND coalesce(report_reference_id, '') = '' END
