-- uses: listing_requests, detail_requests, capture_statuses
SELECT r.*, fetched_at, coalesce(status, 'missing_page') AS status
FROM (
    SELECT site_url, 'detail' AS kind, group_pos, url, page_id FROM detail_requests
    UNION ALL
    SELECT site_url, 'listing', NULL, url, page_id FROM listing_requests
) r LEFT JOIN capture_statuses USING (page_id)
