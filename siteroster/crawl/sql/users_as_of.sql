-- uses: capture_statuses, listing_requests, markup_groups, markup_items
WITH moments AS (
    SELECT unnest(['2025-03-08 00:00:00Z', '2025-03-15 00:00:00Z', '2025-03-22 00:00:00Z'])::TIMESTAMPTZ AS as_of
), usable AS (
    SELECT as_of, url, doc FROM moments JOIN capture_statuses ON fetched_at <= as_of
    QUALIFY status = 'ready'
        AND row_number() OVER (PARTITION BY as_of, url ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT l.as_of, site_url, group_uid, group_name, item_value AS user_uid, item_label AS user_name,
    group_pos, item_pos
FROM listing_requests JOIN usable l USING (url) JOIN markup_groups USING (doc)
JOIN usable d ON d.as_of = l.as_of AND d.url = site_url || detail_path
JOIN markup_items i ON i.doc = d.doc AND container = 'users'
