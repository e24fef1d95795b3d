SELECT frame_id, received_at::TIMESTAMP AS received_at, payload
FROM (${unwrapped_frames})
WHERE NOT is_binary AND NOT is_blank
