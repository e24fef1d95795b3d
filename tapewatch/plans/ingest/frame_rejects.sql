SELECT frame_id, received_at::TIMESTAMP AS received_at,
       CASE WHEN is_binary THEN 'binary'
            WHEN is_blank THEN 'blank'
            WHEN trade IS NULL THEN 'bad_json'
            WHEN NOT list_has_all(json_keys(trade), ['s', 't', 'p', 'q', 'T', 'm']) THEN 'missing_field'
            WHEN NOT is_valid THEN 'bad_value'
            ELSE 'off_watchlist' END AS reject_reason,
       payload
FROM (${parsed_frames})
WHERE NOT is_valid OR upper(symbol) NOT IN (SELECT symbol FROM watchlist)
