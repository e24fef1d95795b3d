WITH alerts AS (
    SELECT severity, fintrac_reportable, created_at::TIMESTAMP AS raised_at, created_at::DATE AS raised_on,
           CASE WHEN status IN ('ESCALATED', 'STR_FILED', 'CLOSED')
                THEN greatest(created_at, reviewed_at)::DATE END AS decided_on
    FROM aml_alerts
),
days AS (
    SELECT raised_on AS report_date FROM alerts UNION SELECT decided_on FROM alerts WHERE decided_on IS NOT NULL
)
SELECT report_date, severity, count(*) FILTER (raised_on = report_date) AS raised,
       count(*) FILTER (decided_on = report_date) AS decided, count(*) FILTER (waits) AS backlog,
       count(*) FILTER (waits AND fintrac_reportable) AS reportable,
       count(*) FILTER (waits AND report_date - raised_on > 7) AS over_7_days,
       count(*) FILTER (waits AND report_date - raised_on > 30) AS over_30_days,
       min(raised_at) FILTER (waits) AS oldest_created_at
FROM (SELECT *, raised_on <= report_date AND coalesce(decided_on > report_date, true) AS waits FROM days, alerts)
GROUP BY ALL
