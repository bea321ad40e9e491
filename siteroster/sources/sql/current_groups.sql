-- uses: run_groups, current_runs
SELECT * FROM run_groups SEMI JOIN current_runs USING (run_id)
