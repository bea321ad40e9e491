-- The sheet records of every site whose latest listing capture is ready, entered or not.
-- uses: capture_statuses, markup_groups, markup_items
WITH usable AS (
    SELECT doc, url, kind, site_url FROM capture_statuses WHERE is_latest AND status = 'ready'
), listed AS (
    SELECT site_url, g.* EXCLUDE (doc) FROM usable JOIN markup_groups g USING (doc) WHERE kind = 'listing'
), items AS (
    SELECT g.*, i.*
    FROM listed g JOIN usable d ON d.url = g.site_url || detail_path JOIN markup_items i USING (doc)
)
SELECT site_url, 'Groups' AS sheet, row_number() OVER (PARTITION BY site_url ORDER BY group_pos) AS line_no,
    [group_uid, group_name, group_description, ad_group, last_synchronized] AS fields
FROM listed
UNION ALL
SELECT site_url, 'Users', row_number() OVER (PARTITION BY site_url ORDER BY group_pos, item_pos),
    [group_uid, group_name, item_value, item_label]
FROM items WHERE container = 'users'
UNION ALL
SELECT site_url, 'Categories',
    row_number() OVER (PARTITION BY site_url ORDER BY item_label, group_pos, item_pos),
    [item_value, item_label, group_uid, group_name]
FROM items WHERE container = 'categories'
