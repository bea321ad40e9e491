-- uses: effective_access, current_paths, current_runs, site_extraction_summary
WITH exported AS (
    SELECT site_url, user_uid, category_uid, list_sort(list(group_uid)) AS was FROM current_paths GROUP BY ALL
), changes AS (
    SELECT site_url, user_uid, category_uid, if(was IS NULL, 'gained', 'lost') AS action,
        coalesce(via_groups, was) AS via_groups
    FROM exported FULL JOIN effective_access e USING (site_url, user_uid, category_uid)
    WHERE was IS NULL OR e.via_groups IS NULL
)
SELECT changes.*, run_id
FROM changes JOIN current_runs USING (site_url) JOIN site_extraction_summary USING (site_url)
WHERE outcome = 'complete'
