-- uses: current_groups, current_runs
WITH fed AS (
    SELECT *, CASE WHEN regexp_full_match(last_synchronized, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):\d\d')
        THEN try_strptime(last_synchronized, '%d/%m/%Y %H:%M') END AS synced
    FROM current_groups JOIN current_runs USING (run_id, site_url) WHERE ad_group <> ''
)
SELECT site_url, group_uid, ad_group, synced AT TIME ZONE 'UTC' AS synchronized_at,
    (saved_on - synced::DATE)::INT AS age_days,
    CASE WHEN last_synchronized = '' THEN 'blank' WHEN synced IS NULL THEN 'unreadable'
        WHEN age_days > 30 THEN 'stale' ELSE 'fresh' END AS sync_state
FROM fed
