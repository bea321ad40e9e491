-- uses: capture_statuses, listing_requests, markup_groups, markup_items
WITH good AS (
    SELECT url, doc, page_id, is_latest FROM capture_statuses WHERE status = 'ready'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC NULLS LAST, page_id DESC) = 1
)
SELECT site_url, group_uid, group_name, item_value AS user_uid, item_label AS user_name,
    group_pos, item_pos, d.page_id, NOT (l.is_latest AND d.is_latest) AS outdated
FROM listing_requests JOIN good l USING (url) JOIN markup_groups USING (doc)
JOIN good d ON d.url = site_url || detail_path
JOIN markup_items i ON i.doc = d.doc AND container = 'users'
