-- Each group's first row in each run, with null text read as empty.
SELECT run_id, site_url, group_uid, coalesce(group_name, '') AS group_name,
    coalesce(group_description, '') AS group_description, coalesce(ad_group, '') AS ad_group,
    coalesce(last_synchronized, '') AS last_synchronized
FROM export_groups JOIN export_runs USING (run_id, site_url)
QUALIFY row_number() OVER (PARTITION BY run_id, group_uid ORDER BY row_no) = 1
