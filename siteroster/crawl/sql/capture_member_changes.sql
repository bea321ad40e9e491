-- uses: capture_statuses, capture_members
WITH steps AS (
    SELECT *, lag(page_id) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS previous_page_id
    FROM capture_statuses WHERE kind = 'detail' AND status = 'ready' AND fetched_at IS NOT NULL
    QUALIFY previous_page_id IS NOT NULL
), sides AS (
    SELECT *, unnest([page_id, previous_page_id]) AS side, unnest(['added', 'removed']) AS action FROM steps
)
SELECT s.page_id, user_uid, site_url, group_uid, min(action) AS action, fetched_at, previous_page_id
FROM sides s JOIN capture_members m ON m.page_id = side GROUP BY ALL HAVING count(*) = 1
