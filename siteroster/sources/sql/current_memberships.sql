-- uses: run_memberships, current_runs
SELECT tenant, site_url, group_uid, user_uid
FROM run_memberships JOIN current_runs USING (run_id, site_url)
