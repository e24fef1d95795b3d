WITH candidates AS (
    SELECT request_id, r.status, coalesce(row_limit, 50) AS wanted,
           coalesce(list(id ORDER BY created_at DESC, id DESC) FILTER (id IS NOT NULL), []) AS newest
    FROM api_requests r LEFT JOIN aml_alerts a
        ON created_at <= requested_at AND (coalesce(r.status, '') = '' OR a.status = upper(r.status))
    WHERE endpoint = '/compliance/alerts'
    GROUP BY request_id, r.status, row_limit
)
SELECT request_id, CASE WHEN wanted BETWEEN 0 AND 200 THEN 'ok' ELSE 'refused' END AS outcome,
       CASE WHEN outcome = 'ok' THEN least(wanted, len(newest))::INT END AS row_count,
       CASE WHEN outcome = 'ok' THEN newest[1:wanted] END AS ids,
       CASE WHEN wanted <= 200 THEN 'Queried alerts status=' || coalesce(status, 'None') || ' limit=' || wanted END
           AS audit_action
FROM candidates
