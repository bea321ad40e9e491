-- uses: current_runs, sheet_rows
SELECT site_url, tenant, run_id, saved_at, count(*) FILTER (sheet = 'Users') AS user_rows,
    count(*) FILTER (sheet = 'Groups') AS group_rows,
    count(*) FILTER (sheet = 'Categories') AS category_rows
FROM current_runs LEFT JOIN sheet_rows USING (run_id, site_url) GROUP BY ALL
