-- uses: ordered_runs, run_memberships
WITH standing AS (
    SELECT * FROM membership_reviews WHERE verdict IN ('keep', 'mistake') AND user_uid <> ''
    QUALIFY row_number() OVER (
        PARTITION BY site_url, group_uid, user_uid ORDER BY reviewed_at DESC, review_id DESC) = 1
), mistakes AS (
    SELECT site_url, group_uid, user_uid, reviewed_at FROM standing WHERE verdict = 'mistake'
), unread AS (
    SELECT run_id, site_url, group_uid FROM export_groups
    EXCEPT SELECT run_id, site_url, group_uid FROM export_users
    EXCEPT SELECT run_id, site_url, group_uid FROM export_categories
), checks AS (
    SELECT site_url, group_uid, user_uid, run_id, run_no, saved_at, coalesce(held, false) AS has_it
    FROM mistakes JOIN ordered_runs USING (site_url)
    ANTI JOIN unread USING (run_id, site_url, group_uid)
    LEFT JOIN (SELECT *, true AS held FROM run_memberships) USING (run_id, site_url, group_uid, user_uid)
    WHERE saved_at > reviewed_at
), results AS (
    SELECT site_url, group_uid, user_uid, arg_max(run_id, run_no) AS last_id,
        CASE WHEN bool_and(has_it) THEN 'still_member'
            WHEN arg_max(has_it, run_no) THEN 'returned' ELSE 'removed' END AS outcome,
        min(saved_at) FILTER (NOT has_it) AS gone_at
    FROM checks GROUP BY ALL
), bypasses AS (
    SELECT r.site_url, r.group_uid, r.user_uid, count(DISTINCT own.category_uid) AS categories
    FROM results r
    JOIN export_categories own
        ON (own.run_id, own.site_url, own.group_uid) = (last_id, r.site_url, r.group_uid)
    JOIN run_memberships m ON m.run_id = last_id AND m.user_uid = r.user_uid
    JOIN export_categories other
        ON (other.run_id, other.site_url, other.group_uid) = (last_id, r.site_url, m.group_uid)
    WHERE m.group_uid <> r.group_uid AND own.category_uid = other.category_uid AND own.category_uid <> ''
    GROUP BY ALL
)
SELECT mistakes.*, coalesce(outcome, 'unchecked') AS outcome, gone_at,
    if(last_id IS NULL, NULL, coalesce(categories, 0)) AS bypass_categories
FROM mistakes
LEFT JOIN results USING (site_url, group_uid, user_uid)
LEFT JOIN bypasses USING (site_url, group_uid, user_uid)
