SELECT 'ALERT_QUERY' AS event_type, request_id AS source_id, 'api' AS actor,
       'Queried alerts status=' || coalesce(status, 'None') || ' limit=' || coalesce(row_limit, 50) AS action,
       NULL::VARCHAR AS metadata, requested_at::TIMESTAMP AS created_at
FROM api_requests
WHERE endpoint = '/compliance/alerts' AND coalesce(row_limit, 50) <= 200
UNION ALL
SELECT 'AI_COMPLIANCE_QUERY', question_id, 'compliance-analyst', 'Query: ' || left(question, 200),
       json_object('symbol', symbol, 'question', question)::VARCHAR, asked_at::TIMESTAMP
FROM analyst_questions
UNION ALL
SELECT 'AI_COMPLIANCE_RESPONSE', question_id, coalesce(responder, 'unknown'),
       'Response generated (' || coalesce(output_tokens, 0) || ' tokens)',
       json_object('context_used', context_used)::VARCHAR, answered_at::TIMESTAMP
FROM analyst_questions
WHERE answered_at IS NOT NULL
