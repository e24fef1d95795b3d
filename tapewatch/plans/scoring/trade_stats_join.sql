SELECT *
FROM (${windowed_records}) LEFT JOIN (${window_statistics}) USING (symbol, window_start, window_end)
