-- uses: ordered_runs
WITH active AS (
    SELECT user_uid FROM export_users JOIN ordered_runs USING (run_id, site_url)
    WHERE next_run_id IS NULL OR epoch(saved_at) >= epoch(TIMESTAMP '2024-12-01')
    UNION
    SELECT user_uid FROM membership_reviews
    WHERE epoch(reviewed_at) >= epoch(TIMESTAMP '2024-12-01')
), records AS (
    SELECT 'users' AS relation, run_id AS record_id, row_no, site_url, group_uid, user_uid, user_name
    FROM export_users
    UNION ALL
    SELECT 'reviews', review_id, NULL, site_url, group_uid, user_uid, NULL FROM membership_reviews
), judged AS (
    SELECT *, user_uid <> '' AND NOT EXISTS (
        FROM active WHERE active.user_uid = records.user_uid) AS is_departed
    FROM records
)
SELECT relation, record_id, row_no, site_url, group_uid,
       if(is_departed, sha256('retention-1|' || user_uid), user_uid) AS user_uid,
       if(is_departed, NULL, user_name) AS user_name
FROM judged
