WITH changes AS (
    SELECT *, new_status IS DISTINCT FROM lag(new_status) OVER (PARTITION BY alert_id ORDER BY acted_at, action_id)
              AS is_change
    FROM (${valid_actions})
),
runs AS (
    SELECT *, sum(is_change::INT) OVER (PARTITION BY alert_id ORDER BY acted_at, action_id)::INT AS status_number
    FROM changes
)
SELECT alert_id, status_number, new_status AS status, min(acted_at) AS valid_from,
       lead(min(acted_at)) OVER (PARTITION BY alert_id ORDER BY status_number) AS valid_to,
       first(actor ORDER BY acted_at, action_id) AS changed_by, count(*) AS actions, valid_to IS NULL AS is_current
FROM runs
GROUP BY alert_id, status_number, new_status
