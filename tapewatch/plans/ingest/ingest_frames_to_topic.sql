SELECT frame_id, symbol AS message_key,
       * EXCLUDE (frame_id) REPLACE (
           replace(strftime(trade_time_iso, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS trade_time_iso,
           replace(strftime(ingested_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS ingested_at
       )
FROM (${trade_normalize})
WHERE upper(symbol) IN (SELECT symbol FROM watchlist)
