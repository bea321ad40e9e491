-- uses: listing_requests, extraction_errors, extract_groups, group_users, group_categories, attach_pages
SELECT site_url,
    CASE WHEN site_url IN (SELECT site_url FROM extraction_errors WHERE stage = 'listing') THEN 'failed'
        WHEN site_url IN (SELECT site_url FROM extraction_errors WHERE stage = 'detail') THEN 'partial'
        ELSE 'complete' END AS outcome,
    (SELECT count(*) FROM extract_groups WHERE site_url = s.site_url) AS group_rows,
    (SELECT count(*) FROM group_users WHERE site_url = s.site_url) AS user_rows,
    (SELECT count(*) FROM group_categories WHERE site_url = s.site_url) AS category_rows,
    (SELECT count(*) FROM extraction_errors WHERE site_url = s.site_url AND stage = 'detail') AS failed_groups,
    (SELECT min(fetched_at) FROM attach_pages WHERE site_url = s.site_url AND status = 'ready') AS oldest_fetch,
    (SELECT max(fetched_at) FROM attach_pages WHERE site_url = s.site_url AND status = 'ready') AS newest_fetch
FROM listing_requests s
