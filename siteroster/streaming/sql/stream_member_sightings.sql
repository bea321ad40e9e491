-- uses: capture_statuses, capture_members
WITH shown AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1 AS is_last
    FROM capture_statuses WHERE kind = 'detail' AND status = 'ready' AND fetched_at IS NOT NULL
)
SELECT site_url, group_uid, user_uid, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    count(*) AS sightings, bool_or(is_last) AS still_member
FROM shown JOIN capture_members USING (page_id) GROUP BY ALL
