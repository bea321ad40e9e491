-- uses: current_runs, current_memberships, current_grants
WITH names AS (
    SELECT user_uid, user_name, count(*) OVER (PARTITION BY user_uid) AS names
    FROM export_users JOIN current_runs USING (run_id, site_url) WHERE user_name <> ''
    GROUP BY user_uid, user_name
    QUALIFY row_number() OVER (PARTITION BY user_uid ORDER BY count(DISTINCT site_url) DESC, user_name) = 1
)
SELECT user_uid, user_name, coalesce(names, 0) AS name_count, count(DISTINCT tenant) AS tenant_count,
    count(DISTINCT site_url) AS site_count, count(DISTINCT (site_url, group_uid)) AS group_count,
    count(DISTINCT (site_url, category_uid)) FILTER (category_uid IS NOT NULL) AS category_count
FROM current_memberships
LEFT JOIN current_grants USING (site_url, group_uid) LEFT JOIN names USING (user_uid)
GROUP BY ALL
