-- uses: current_memberships, current_grants
WITH holdings AS (
    SELECT site_url, user_uid, list_sort(list_distinct(list(category_uid))) AS category_uids,
        list_sort(list(DISTINCT group_uid)) AS group_uids
    FROM current_memberships LEFT JOIN current_grants USING (site_url, group_uid) GROUP BY ALL
)
SELECT site_url, min(user_uid) AS first_user_uid, category_uids, count(*) AS user_count,
    count(DISTINCT group_uids) AS group_sets
FROM holdings GROUP BY ALL
