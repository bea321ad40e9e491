-- uses: current_paths
SELECT p.site_url, p.group_uid, p.user_uid, count(DISTINCT p.category_uid) AS category_count,
    list_sort(list(DISTINCT o.group_uid)) AS covering_groups
FROM current_paths p
LEFT JOIN current_paths o ON o.site_url = p.site_url AND o.user_uid = p.user_uid
    AND o.category_uid = p.category_uid AND o.group_uid <> p.group_uid
GROUP BY ALL HAVING bool_and(o.group_uid IS NOT NULL)
