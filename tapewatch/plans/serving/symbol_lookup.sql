SELECT request_id, upper(r.symbol) AS symbol, vwap, price_zscore AS zscore, computed_at::TIMESTAMP AS updated_at,
       'signal-cache' AS source
FROM api_requests r LEFT JOIN signal_events s
    ON upper(s.symbol) = upper(r.symbol) AND epoch_us(requested_at) - epoch_us(computed_at) BETWEEN 0 AND 299999999
WHERE endpoint = '/risk/vwap'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY computed_at DESC, record_id DESC) = 1
