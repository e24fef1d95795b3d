WITH refreshed AS (
    SELECT upper(symbol) AS symbol, computed_at::TIMESTAMP AS refreshed_at, count(*) AS refreshes
    FROM signal_events
    WHERE symbol IS NOT NULL
    GROUP BY ALL
),
paused AS (
    SELECT *, coalesce(refreshed_at >= lag(refreshed_at) OVER (PARTITION BY symbol ORDER BY refreshed_at)
                                       + INTERVAL 300 SECOND, true) AS begins
    FROM refreshed
)
SELECT symbol, max(refreshed_at) + INTERVAL 300 SECOND AS expired_at, min(refreshed_at) AS live_since,
       sum(refreshes)::BIGINT AS refreshes
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY symbol ORDER BY refreshed_at) AS spell FROM paused)
GROUP BY symbol, spell
HAVING expired_at <= (SELECT max(computed_at)::TIMESTAMP FROM signal_events)
