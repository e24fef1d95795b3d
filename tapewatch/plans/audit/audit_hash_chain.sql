WITH RECURSIVE digests AS (
    SELECT id, time_bucket(INTERVAL 1 HOUR, created_at::TIMESTAMP) AS hour_start,
           sha256(array_to_string(list_transform(
               [id::VARCHAR, event_type, alert_id, actor, action, metadata, epoch_us(created_at)::VARCHAR],
               lambda field: coalesce(strlen(field) || ':' || field, '-')
           ), '')) AS digest
    FROM compliance_audit_log
),
seals AS MATERIALIZED (
    SELECT hour_start, count(*) AS events, sha256(string_agg(digest, '' ORDER BY id)) AS hour_digest,
           row_number() OVER (ORDER BY hour_start) AS link
    FROM digests
    GROUP BY hour_start
),
links AS (
    SELECT *, sha256(repeat('0', 64) || hour_digest) AS chain_digest FROM seals WHERE link = 1
    UNION ALL
    SELECT s.*, sha256(l.chain_digest || s.hour_digest) FROM links l JOIN seals s ON s.link = l.link + 1
)
SELECT hour_start, events, hour_digest, chain_digest FROM links
