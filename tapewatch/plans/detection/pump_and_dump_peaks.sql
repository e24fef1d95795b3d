WITH closes AS (${minute_closes})
SELECT c.symbol, c.minute_start AS peak_minute, c.close_price AS peak_price,
       min(n.close_price) FILTER (n.minute_start < c.minute_start) AS low_before,
       min(n.close_price) FILTER (n.minute_start > c.minute_start) AS low_after, sum(n.volume) AS volume
FROM closes c JOIN closes n ON n.symbol = c.symbol AND abs(epoch(n.minute_start) - epoch(c.minute_start)) <= 300
GROUP BY c.symbol, c.minute_start, c.close_price
HAVING peak_price > max(n.close_price) FILTER (n.minute_start < c.minute_start)
   AND peak_price >= max(n.close_price) FILTER (n.minute_start > c.minute_start)
   AND peak_price >= 1.02 * low_before AND peak_price >= 1.02 * low_after
