-- uses: current_runs
SELECT DISTINCT site_url, group_uid, category_uid
FROM export_categories JOIN current_runs USING (run_id, site_url) WHERE category_uid <> ''
