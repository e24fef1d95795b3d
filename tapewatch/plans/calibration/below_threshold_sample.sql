SELECT symbol, trade_id, trade_date, price_zscore, count(*) OVER stratum AS stratum_size,
       stratum_size / ceil(stratum_size / 10) AS sample_weight
FROM (${scored_archive})
WHERE abs(price_zscore) > 2.25 AND abs(price_zscore) <= 3
WINDOW stratum AS (PARTITION BY symbol, trade_date)
QUALIFY row_number() OVER (stratum ORDER BY sha256(symbol || ':' || trade_id)) <= ceil(stratum_size / 10)
