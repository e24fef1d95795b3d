WITH candidates AS (
    SELECT request_id, coalesce(row_limit, 100) AS wanted,
           coalesce(list(id ORDER BY created_at DESC, id DESC) FILTER (id IS NOT NULL), []) AS newest
    FROM api_requests LEFT JOIN compliance_audit_log ON created_at <= requested_at
    WHERE endpoint = '/compliance/audit'
    GROUP BY request_id, row_limit
)
SELECT request_id, CASE WHEN wanted BETWEEN 0 AND 1000 THEN 'ok' ELSE 'refused' END AS outcome,
       CASE WHEN outcome = 'ok' THEN least(wanted, len(newest))::INT END AS row_count,
       CASE WHEN outcome = 'ok' THEN newest[1:wanted] END AS event_ids
FROM candidates
