SELECT member, count(*) AS occurrences, count(*) FILTER (json_type(trade, member) = 'NULL') AS "nulls",
       min(received_at)::TIMESTAMP AS first_seen_at, max(received_at)::TIMESTAMP AS last_seen_at
FROM (SELECT *, unnest(json_keys(trade)) AS member FROM (${unwrapped_frames}))
GROUP BY member
