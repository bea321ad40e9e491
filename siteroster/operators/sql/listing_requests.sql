-- uses: validate_site_urls, latest_captures
SELECT site_url, url, entry_count, page_id
FROM (
    SELECT site_url, site_url || '_layouts/15/PWA/Admin/ManageGroups.aspx' AS url, count(*) AS entry_count
    FROM validate_site_urls WHERE is_valid GROUP BY site_url
) LEFT JOIN latest_captures USING (url)
