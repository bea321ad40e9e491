-- uses: group_users, group_categories
SELECT site_url, user_uid, category_uid, min(user_name) AS user_name, min(category_name) AS category_name,
    list_sort(list(DISTINCT group_uid)) AS via_groups
FROM group_users JOIN group_categories USING (site_url, group_uid)
WHERE user_uid <> '' AND category_uid <> '' GROUP BY ALL
