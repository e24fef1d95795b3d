WITH contexts AS (
    SELECT question_id,
           concat_ws(repeat(chr(10), 2), (${context_dashboard}), block, (SELECT block FROM (${context_alerts})))
               AS context
    FROM (${context_signals})
)
SELECT question_id, context,
       concat_ws(repeat(chr(10), 2), 'Here is the current live market risk and compliance data:', context,
                 'Based on this live data, please answer the following compliance question:', question) AS prompt
FROM contexts JOIN analyst_questions USING (question_id)
