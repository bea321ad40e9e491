-- uses: extract_groups, group_items, extraction_errors
SELECT container AS relation, site_url, group_pos, group_uid, group_name, item_pos,
    [item_value, item_label] AS details
FROM group_items
UNION ALL
SELECT 'groups', site_url, group_pos, group_uid, group_name, NULL,
    [group_description, ad_group, last_synchronized]
FROM extract_groups
UNION ALL
SELECT 'errors', site_url, NULL, group_uid, NULL, NULL, [coalesce(url, ''), stage, reason]
FROM extraction_errors
