-- The saved rows of the extraction over all sources, and of the one over the files alone.
-- uses: pooled_statuses, listing_requests, validate_site_urls, markup_groups, markup_items
WITH latest AS (
    SELECT pool, url, doc, status
    FROM (SELECT *, unnest(if(source = 'files', ['all', 'files'], ['all'])) AS pool FROM pooled_statuses)
    QUALIFY row_number() OVER (PARTITION BY pool, url
        ORDER BY fetched_at DESC NULLS LAST, trust DESC, origin DESC, serial DESC) = 1
), listings AS (
    SELECT pool, site_url, url, doc, coalesce(status, 'missing_page') AS status
    FROM (SELECT *, unnest(['all', 'files']) AS pool FROM listing_requests)
    LEFT JOIN latest USING (pool, url)
), details AS (
    SELECT l.pool, site_url, g.* EXCLUDE (doc), d.doc, coalesce(d.status, 'missing_page') AS status
    FROM listings l JOIN markup_groups g USING (doc)
    LEFT JOIN latest d ON d.pool = l.pool AND d.url = site_url || detail_path
    WHERE l.status = 'ready'
)
SELECT pool, container AS relation, site_url, group_pos, group_uid, group_name, item_pos,
    [item_value, item_label] AS details
FROM details JOIN markup_items USING (doc) WHERE status = 'ready' AND container <> 'menu'
UNION ALL
SELECT pool, 'groups', site_url, group_pos, group_uid, group_name, NULL,
    [group_description, ad_group, last_synchronized]
FROM details
UNION ALL
SELECT pool, 'errors', site_url, NULL, group_uid, NULL, NULL, [site_url || detail_path, 'detail', status]
FROM details WHERE status <> 'ready'
UNION ALL
SELECT pool, 'errors', site_url, NULL, NULL, NULL, NULL, [url, 'listing', status]
FROM listings WHERE status <> 'ready'
UNION ALL
SELECT unnest(['all', 'files']), 'errors', NULL, NULL, NULL, NULL, NULL,
    [coalesce(raw_url, ''), 'site', 'invalid_url']
FROM sites JOIN validate_site_urls USING (entry_id) WHERE NOT is_valid
