-- uses: current_runs, current_paths
WITH standing AS (
    SELECT * FROM membership_reviews WHERE verdict IN ('keep', 'mistake') AND user_uid <> ''
    QUALIFY row_number() OVER (
        PARTITION BY site_url, group_uid, user_uid ORDER BY reviewed_at DESC, review_id DESC) = 1
), named AS (
    SELECT site_url, group_uid, user_uid,
           coalesce(group_name, '') AS group_name, coalesce(user_name, '') AS user_name
    FROM export_users SEMI JOIN current_runs USING (run_id, site_url) WHERE user_uid <> ''
    QUALIFY row_number() OVER (PARTITION BY site_url, group_uid, user_uid ORDER BY row_no) = 1
), only_paths AS (
    SELECT * FROM current_paths
    QUALIFY count(*) OVER (PARTITION BY site_url, user_uid, category_uid) = 1
), sole AS (
    SELECT site_url, group_uid, user_uid, count(*) AS categories FROM only_paths GROUP BY ALL
), due AS (
    SELECT named.*,
           CASE WHEN verdict = 'mistake' THEN 'objected'
                WHEN verdict IS NULL THEN 'unreviewed'
                WHEN epoch(reviewed_at) < epoch(TIMESTAMP '2024-12-01') THEN 'expired' END AS reason,
           reviewed_at, coalesce(categories, 0) AS sole_categories
    FROM named
    LEFT JOIN standing USING (site_url, group_uid, user_uid)
    LEFT JOIN sole USING (site_url, group_uid, user_uid)
)
SELECT *, row_number() OVER (
    PARTITION BY site_url
    ORDER BY list_position(['objected', 'unreviewed', 'expired'], reason), sole_categories DESC,
             group_uid, user_uid) AS line_no
FROM due WHERE reason IS NOT NULL
