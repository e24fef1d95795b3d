SELECT reviewed_by, date_trunc('week', reviewed_at)::DATE AS week_start, count(*) AS reviews,
       count(*) FILTER (status = 'ESCALATED') AS escalated, count(*) FILTER (status = 'STR_FILED') AS filed,
       count(*) FILTER (turnaround < 0) AS misdated,
       quantile_cont(turnaround, 0.5) FILTER (turnaround >= 0) AS median_seconds,
       quantile_cont(turnaround, 0.9) FILTER (turnaround >= 0) AS p90_seconds
FROM (SELECT *, (epoch_us(reviewed_at) - epoch_us(created_at)) / 1e6 AS turnaround FROM (${stored_alerts}))
WHERE reviewed_by IS NOT NULL AND reviewed_at IS NOT NULL
GROUP BY reviewed_by, week_start
