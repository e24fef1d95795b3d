WITH trail AS (SELECT *, created_at::DATE AS event_date FROM (${audit_events})),
favourites AS (
    SELECT event_date, upper(members ->> '$.symbol') AS top_symbol
    FROM trail
    WHERE event_type = 'AI_COMPLIANCE_QUERY' AND json_type(members, '$.symbol') = 'VARCHAR' AND top_symbol <> ''
    GROUP BY event_date, top_symbol
    QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, top_symbol) = 1
)
SELECT event_date, count(*) FILTER (event_type = 'ALERT_QUERY') AS alert_queries,
       count(*) FILTER (event_type = 'AI_COMPLIANCE_QUERY') AS questions,
       count(*) FILTER (event_type = 'AI_COMPLIANCE_RESPONSE') AS responses,
       count(*) FILTER (event_type = 'AI_COMPLIANCE_RESPONSE' AND (members -> '$.context_used')::VARCHAR = 'true')
           AS grounded_responses,
       coalesce(sum(try_cast(regexp_extract(action, '^Response generated \((\d{1,9}) tokens\)\z', 1) AS BIGINT))
                FILTER (event_type = 'AI_COMPLIANCE_RESPONSE'), 0)::BIGINT AS output_tokens,
       top_symbol
FROM trail LEFT JOIN favourites USING (event_date)
GROUP BY event_date, top_symbol
