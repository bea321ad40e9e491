-- uses: current_runs, current_paths, current_memberships
WITH granted AS (
    SELECT site_url, category_uid, arg_min(coalesce(category_name, ''), row_no) AS category_name,
        count(DISTINCT group_uid) AS group_count
    FROM export_categories JOIN current_runs USING (run_id, site_url) WHERE category_uid <> '' GROUP BY ALL
), site_sizes AS (
    SELECT site_url, count(DISTINCT user_uid) AS site_users FROM current_memberships GROUP BY ALL
)
SELECT site_url, category_uid, category_name, group_count, count(DISTINCT user_uid) AS user_count,
    count(DISTINCT user_uid) / min(site_users) AS user_share
FROM granted LEFT JOIN current_paths USING (site_url, category_uid) LEFT JOIN site_sizes USING (site_url)
GROUP BY ALL
