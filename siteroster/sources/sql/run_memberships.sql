SELECT DISTINCT run_id, site_url, group_uid, user_uid
FROM export_users JOIN export_runs USING (run_id, site_url) WHERE user_uid <> ''
