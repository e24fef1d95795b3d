SELECT (3 - grouping(a.alert_month) - grouping(a.symbol) - grouping(a.severity))::INT AS depth,
       coalesce(a.alert_month, 'ALL') AS alert_month, coalesce(a.symbol, 'ALL') AS symbol,
       coalesce(a.severity, 'ALL') AS severity, count(*) AS total_alerts,
       count(*) FILTER (status = 'OPEN') AS open_alerts, count(*) FILTER (status = 'UNDER_REVIEW') AS under_review,
       count(*) FILTER (status = 'ESCALATED') AS escalated, count(*) FILTER (status = 'STR_FILED') AS str_filed,
       total_alerts - open_alerts - under_review - escalated - str_filed AS other_status,
       count(*) FILTER (fintrac_reportable) AS reportable, coalesce(sum(notional_at_alert), 0) AS notional,
       min(created_at) FILTER (status = 'OPEN') AS oldest_open_at
FROM (SELECT *, strftime(created_at, '%Y-%m') AS alert_month FROM (${stored_alerts})) a
GROUP BY ROLLUP (a.alert_month, a.symbol, a.severity)
HAVING count(*) > 0
