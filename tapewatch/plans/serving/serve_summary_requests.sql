WITH newest AS (
    SELECT request_id, a.*
    FROM api_requests LEFT JOIN aml_alerts a ON created_at <= requested_at
    WHERE endpoint = '/compliance/summary'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY created_at DESC, id DESC) <= 1000
)
SELECT request_id, count(id) AS total_alerts, count(*) FILTER (status = 'OPEN') AS "open",
       count(*) FILTER (status = 'UNDER_REVIEW') AS under_review,
       count(*) FILTER (fintrac_reportable) AS fintrac_reportable, count(*) FILTER (status = 'STR_FILED') AS str_filed
FROM newest
GROUP BY request_id
