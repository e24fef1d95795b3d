SELECT id, a.alert_id, coalesce(last(new_status ORDER BY acted_at, action_id), a.status) AS status,
       CASE WHEN count(action_id) > 0 THEN last(actor ORDER BY acted_at, action_id) ELSE a.reviewed_by END
           AS reviewed_by,
       coalesce(max(acted_at), a.reviewed_at) AS reviewed_at,
       coalesce(last(x.report_reference_id ORDER BY acted_at, action_id) FILTER (x.report_reference_id IS NOT NULL),
                a.report_reference_id) AS report_reference_id,
       coalesce(last(note ORDER BY acted_at, action_id) FILTER (note IS NOT NULL), a.notes) AS notes,
       count(action_id) AS actions_applied
FROM (${stored_alerts}) a LEFT JOIN (${valid_actions}) x
    ON x.alert_id = a.alert_id AND (a.reviewed_at IS NULL OR a.reviewed_at < acted_at)
GROUP BY id, a.alert_id, a.status, a.reviewed_by, a.reviewed_at, a.report_reference_id, a.notes
