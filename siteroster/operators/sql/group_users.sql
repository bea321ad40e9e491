-- uses: group_items
SELECT site_url, group_uid, group_name, item_value AS user_uid, item_label AS user_name,
    group_pos, item_pos
FROM group_items WHERE container = 'users'
