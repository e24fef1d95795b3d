WITH candidates AS (
    SELECT request_id, coalesce(row_limit, 50) AS wanted,
           coalesce(list(id ORDER BY computed_at DESC, id DESC) FILTER (id IS NOT NULL), []) AS newest
    FROM api_requests r LEFT JOIN risk_signals s
        ON computed_at <= requested_at AND (coalesce(r.symbol, '') = '' OR s.symbol = upper(r.symbol))
    WHERE endpoint = '/risk/signals'
    GROUP BY request_id, row_limit
)
SELECT request_id, CASE WHEN wanted BETWEEN 0 AND 500 THEN 'ok' ELSE 'refused' END AS outcome,
       CASE WHEN outcome = 'ok' THEN least(wanted, len(newest))::INT END AS row_count,
       CASE WHEN outcome = 'ok' THEN newest[1:wanted] END AS signal_ids
FROM candidates
