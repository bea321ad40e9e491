-- uses: current_memberships
WITH premises AS (
    SELECT site_url, user_uid, list_sort(list_distinct([a.group_uid, b.group_uid])) AS if_groups,
        count(*) OVER (PARTITION BY site_url, a.group_uid, b.group_uid) AS if_users
    FROM current_memberships a JOIN current_memberships b USING (site_url, user_uid)
    WHERE a.group_uid <= b.group_uid
), conclusions AS (
    SELECT site_url, user_uid, group_uid AS then_group,
        count(*) OVER (PARTITION BY site_url, group_uid)
            / count(DISTINCT user_uid) OVER (PARTITION BY site_url) AS then_share
    FROM current_memberships
)
SELECT site_url, if_groups, then_group, count(*) AS support, count(*) / if_users AS confidence,
    count(*) / if_users / then_share AS lift
FROM premises JOIN conclusions USING (site_url, user_uid) WHERE NOT list_contains(if_groups, then_group)
GROUP BY site_url, if_groups, then_group, if_users, then_share
HAVING count(*) >= 5 AND 5 * count(*) >= 4 * if_users
