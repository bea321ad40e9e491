-- uses: current_runs, group_users, extract_groups, attach_pages
WITH stored AS (
    SELECT site_url, group_uid, user_uid, arg_min(coalesce(user_name, ''), row_no) AS was
    FROM export_users JOIN current_runs USING (run_id, site_url) WHERE user_uid <> '' GROUP BY ALL
), fresh AS (
    SELECT site_url, group_uid, user_uid, arg_min(user_name, (group_pos, item_pos)) AS now
    FROM group_users WHERE user_uid <> '' GROUP BY ALL
), listings AS (
    SELECT site_url, status AS listing FROM attach_pages WHERE kind = 'listing'
), details AS (
    SELECT DISTINCT site_url, group_uid, status AS detail
    FROM extract_groups JOIN attach_pages USING (site_url, group_pos)
)
SELECT site_url, group_uid, user_uid,
    CASE WHEN was IS NULL THEN 'inserted' WHEN now = was THEN 'unchanged' WHEN now <> was THEN 'updated'
        WHEN listing = 'ready' AND (detail IS NULL OR detail = 'ready') THEN 'deleted'
        ELSE 'kept' END AS action,
    coalesce(now, was) AS user_name
FROM (SELECT * FROM stored FULL JOIN fresh USING (site_url, group_uid, user_uid))
LEFT JOIN listings USING (site_url) LEFT JOIN details USING (site_url, group_uid)
