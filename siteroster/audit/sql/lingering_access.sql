-- uses: run_groups, current_memberships, current_grants
WITH fed_members AS (
    SELECT run_memberships.* FROM run_memberships JOIN run_groups USING (run_id, group_uid)
    WHERE ad_group <> ''
), dropped AS (
    SELECT tenant, user_uid, max(next_saved_at) AS dropped_at
    FROM fed_members was JOIN ordered_runs USING (run_id)
    WHERE EXISTS (FROM fed_members m WHERE m.run_id = next_run_id AND m.group_uid = was.group_uid)
        AND NOT EXISTS (FROM fed_members m
            WHERE m.run_id = next_run_id AND m.group_uid = was.group_uid AND m.user_uid = was.user_uid)
    GROUP BY ALL
), still_fed AS (
    SELECT tenant, user_uid FROM fed_members JOIN current_runs USING (run_id)
)
SELECT m.site_url, m.group_uid, m.user_uid, m.tenant, dropped_at, saved_at AS last_seen_at,
    (SELECT count(*) FROM current_grants g WHERE g.site_url = m.site_url AND g.group_uid = m.group_uid)
        AS category_count
FROM current_memberships m JOIN dropped USING (tenant, user_uid)
ANTI JOIN still_fed USING (tenant, user_uid)
JOIN current_runs USING (site_url)
