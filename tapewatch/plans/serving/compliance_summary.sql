SELECT count(*) AS total_alerts, count(*) FILTER (status = 'OPEN') AS "open",
       count(*) FILTER (status = 'UNDER_REVIEW') AS under_review,
       count(*) FILTER (fintrac_reportable) AS fintrac_reportable, count(*) FILTER (status = 'STR_FILED') AS str_filed
FROM (SELECT * FROM aml_alerts ORDER BY created_at DESC, id DESC LIMIT 1000)
