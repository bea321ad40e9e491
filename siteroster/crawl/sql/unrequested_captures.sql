-- uses: capture_statuses, attach_pages
SELECT c.url,
    CASE WHEN c.kind = 'other' THEN 'other_page' WHEN l.status IS NULL THEN 'unknown_site'
        WHEN l.status <> 'ready' THEN 'listing_failed' ELSE 'unlisted_group' END AS reason,
    count(*) AS capture_count, coalesce(sum(html_bytes), 0)::BIGINT AS html_bytes
FROM capture_statuses c LEFT JOIN attach_pages l ON l.site_url = c.site_url AND l.kind = 'listing'
WHERE c.url NOT IN (SELECT url FROM attach_pages)
GROUP BY ALL
