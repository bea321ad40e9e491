-- uses: current_groups, current_memberships, current_grants
SELECT site_url, group_uid, group_name, count(DISTINCT user_uid) AS member_count,
    count(DISTINCT category_uid) AS category_count,
    (rank() OVER (PARTITION BY site_url ORDER BY count(DISTINCT user_uid) DESC))::INT AS size_rank
FROM current_groups
LEFT JOIN current_memberships USING (site_url, group_uid) LEFT JOIN current_grants USING (site_url, group_uid)
GROUP BY site_url, group_uid, group_name
