WITH shown AS (
    SELECT question_id, s.*
    FROM analyst_questions q LEFT JOIN (${stored_signals}) s
        ON coalesce(q.symbol, '') = '' OR s.symbol = upper(q.symbol)
    QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY computed_at DESC, id DESC) <= 10
)
SELECT question_id, count(id)::INT AS signal_count,
       coalesce('=== RECENT RISK SIGNALS ===' || chr(10) || string_agg(
           'Symbol: ' || symbol || ' | VWAP: ' || vwap
           || ' | Price Z-Score: ' || coalesce(price_zscore::VARCHAR, 'None')
           || ' | Anomalous: ' || CASE is_anomalous WHEN true THEN 'True' WHEN false THEN 'False' ELSE 'None' END
           || ' | Window: ' || replace(strftime(window_start, '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '')
           || ' to ' || replace(strftime(window_end, '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', ''),
           chr(10) ORDER BY computed_at DESC, id DESC
       ), 'No risk signals in database yet.') AS block
FROM shown
GROUP BY question_id
