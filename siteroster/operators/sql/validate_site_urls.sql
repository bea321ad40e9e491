-- uses: normalize_site_urls
SELECT entry_id, site_url, coalesce(regexp_full_match(site_url,
    'https://[a-zA-Z0-9-]+\.sharepoint\.example/sites/[a-zA-Z0-9_-]+/'), false) AS is_valid
FROM normalize_site_urls
