WITH headline (place, symbol) AS (VALUES (1, 'BTCUSDT'), (2, 'ETHUSDT'), (3, 'SOLUSDT'), (4, 'XRPUSDT'))
SELECT concat_ws(
           chr(10),
           '=== LIVE MARKET RISK SIGNALS ===',
           string_agg(symbol || ': VWAP=' || coalesce(try_cast(vwap::VARCHAR AS DECIMAL(38, 8))::VARCHAR, 'None')
                      || ', Z-Score=' || coalesce(try_cast(zscore::VARCHAR AS DECIMAL(38, 4))::VARCHAR, 'None'),
                      chr(10) ORDER BY place),
           'Active Alerts: ' || (SELECT count(*) FROM signal_events WHERE is_anomalous)
       ) AS block
FROM headline LEFT JOIN (${live_entries}) USING (symbol)
