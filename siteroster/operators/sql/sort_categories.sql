-- uses: current_runs
SELECT *, row_number() OVER (PARTITION BY site_url ORDER BY category_name NULLS FIRST, row_no) - 1 AS sort_pos
FROM export_categories SEMI JOIN current_runs USING (run_id, site_url)
