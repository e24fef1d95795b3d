-- Each frame with its trade as JSON, or null if it holds no trade object.
SELECT * EXCLUDE (document, candidate), CASE WHEN json_type(candidate) = 'OBJECT' THEN candidate END AS trade
FROM (
    SELECT *, CASE WHEN json_exists(document, '$.data') THEN document -> '$.data' ELSE document END AS candidate
    FROM (
        SELECT *, CASE WHEN NOT is_binary AND json_valid(payload) THEN payload::JSON END AS document,
               coalesce(regexp_full_match(payload, '(?s)[\s\v\x{85}\pZ]*.?[\s\v\x{85}\pZ]*'), true) AS is_blank
        FROM exchange_frames
    )
)
