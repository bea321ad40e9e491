-- uses: group_items
SELECT site_url, item_value AS category_uid, item_label AS category_name, group_uid, group_name,
    group_pos, item_pos,
    row_number() OVER (PARTITION BY site_url ORDER BY item_label, group_pos, item_pos) - 1 AS sort_pos
FROM group_items WHERE container = 'categories'
