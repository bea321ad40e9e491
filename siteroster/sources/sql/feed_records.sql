-- Every JSON line, with its typed fields if it is accepted.
WITH objects AS (
    SELECT line_id, CASE WHEN json_valid(json_text) THEN json_text::JSON END AS line
    FROM capture_feed
), judged AS (
    SELECT *, coalesce(
        json_type(line, '$.page_id') IN ('BIGINT', 'UBIGINT')
        AND try_cast(line ->> '$.page_id' AS BIGINT) IS NOT NULL
        AND json_type(line, '$.url') = 'VARCHAR'
        AND coalesce(json_type(line, '$.html'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(line, '$.final_url'), 'NULL') IN ('VARCHAR', 'NULL')
        AND ((line ->> '$.fetched_at') IS NULL
            OR regexp_full_match(line ->> '$.fetched_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            AND try_cast(line ->> '$.fetched_at' AS TIMESTAMPTZ) IS NOT NULL),
        false) AS accepted
    FROM objects
)
SELECT line_id, accepted, (record ->> '$.page_id')::BIGINT AS page_id, record ->> '$.url' AS url,
    record ->> '$.final_url' AS final_url, (record ->> '$.fetched_at')::TIMESTAMPTZ AS fetched_at,
    record ->> '$.html' AS html
FROM (SELECT *, CASE WHEN accepted THEN line END AS record FROM judged)
