-- uses: validate_site_urls, attach_pages, extract_groups
SELECT site_url, group_uid, url, kind AS stage, status AS reason
FROM attach_pages LEFT JOIN extract_groups USING (site_url, group_pos) WHERE status <> 'ready'
UNION ALL
SELECT NULL, NULL, raw_url, 'site', 'invalid_url'
FROM sites JOIN validate_site_urls USING (entry_id) WHERE NOT is_valid
