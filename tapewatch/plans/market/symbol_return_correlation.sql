WITH closes AS (${minute_closes}),
moves AS (
    SELECT c.symbol, c.minute_start, ln(c.close_price::DOUBLE / p.close_price::DOUBLE) AS change
    FROM closes c JOIN closes p ON p.symbol = c.symbol AND p.minute_start = c.minute_start - INTERVAL 1 MINUTE
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_minutes,
       CASE WHEN max(a.change) > min(a.change) AND max(b.change) > min(b.change)
            THEN corr(a.change, b.change) END AS correlation
FROM moves a JOIN moves b ON a.minute_start = b.minute_start AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
HAVING count(*) >= 5
