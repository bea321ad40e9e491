-- uses: sheet_rows, current_runs
SELECT sheet, site_url, row_no, fields FROM sheet_rows JOIN current_runs USING (run_id, site_url)
