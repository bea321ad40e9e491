-- uses: export_site_sheets, next_snapshot_names, sheet_rows
WITH last_id AS (
    SELECT coalesce(max(run_id), 0)
    FROM (SELECT run_id FROM export_runs UNION ALL SELECT run_id FROM sheet_rows)
), runs AS (
    SELECT (FROM last_id) + row_number() OVER (ORDER BY site_url) AS run_id, site_url,
        coalesce(next_name, 'out') AS snapshot_name
    FROM (SELECT DISTINCT site_url FROM export_site_sheets) LEFT JOIN next_snapshot_names USING (site_url)
)
SELECT runs.*, sheet, (line_no - 1)::INT AS row_no, fields
FROM runs JOIN export_site_sheets USING (site_url) WHERE line_no > 0
