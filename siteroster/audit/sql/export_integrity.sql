WITH links AS (
    SELECT run_id, site_url, group_uid, group_name, user_uid AS uid, 'users' AS sheet FROM export_users
    UNION ALL
    SELECT run_id, site_url, group_uid, group_name, category_uid, 'categories' FROM export_categories
), names AS (
    SELECT run_id, site_url, group_uid, list(coalesce(group_name, '')) AS names FROM export_groups GROUP BY ALL
), listed AS (
    SELECT run_id, site_url, count(*) AS total, count(DISTINCT group_uid) AS different
    FROM export_groups GROUP BY ALL
), found AS (
    SELECT run_id, site_url FROM export_runs
    UNION SELECT run_id, site_url FROM export_groups
    UNION SELECT run_id, site_url FROM links
)
SELECT run_id, site_url, saved_at IS NOT NULL AS finished, coalesce(total, 0) AS group_rows,
    count(sheet) FILTER (sheet = 'users') AS user_rows,
    count(sheet) FILTER (sheet = 'categories') AS category_rows,
    coalesce(total - different, 0) AS repeated_groups,
    count(sheet) FILTER (coalesce(uid, '') = '') AS blank_ids,
    count(sheet) FILTER (n.names IS NULL) AS orphan_links,
    count(sheet) FILTER (NOT list_contains(n.names, coalesce(group_name, ''))) AS name_mismatches
FROM found
LEFT JOIN export_runs USING (run_id, site_url) LEFT JOIN listed USING (run_id, site_url)
LEFT JOIN links USING (run_id, site_url) LEFT JOIN names n USING (run_id, site_url, group_uid)
GROUP BY ALL
