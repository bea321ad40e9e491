-- The archive's rows of all three sheets, with their fields in header order.
SELECT 'Users' AS sheet, run_id, site_url, row_no, [group_uid, group_name, user_uid, user_name] AS fields
FROM export_users
UNION ALL
SELECT 'Groups', run_id, site_url, row_no,
    [group_uid, group_name, group_description, ad_group, last_synchronized]
FROM export_groups
UNION ALL
SELECT 'Categories', run_id, site_url, row_no, [category_uid, category_name, group_uid, group_name]
FROM export_categories
