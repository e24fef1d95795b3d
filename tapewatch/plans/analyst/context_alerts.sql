SELECT count(*)::INT AS alert_count,
       coalesce('=== ACTIVE AML ALERTS ===' || chr(10) || string_agg(
           'Alert: ' || alert_type || ' | Symbol: ' || symbol || ' | Severity: ' || severity
           || ' | FINTRAC Reportable: '
           || CASE fintrac_reportable WHEN true THEN 'True' WHEN false THEN 'False' ELSE 'None' END
           || ' | Status: ' || coalesce(status, 'None'),
           chr(10) ORDER BY created_at DESC, id DESC
       ), 'No AML alerts currently active.') AS block
FROM (SELECT * FROM aml_alerts ORDER BY created_at DESC, id DESC LIMIT 10)
