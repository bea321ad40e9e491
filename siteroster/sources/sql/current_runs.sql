-- uses: ordered_runs
SELECT * FROM ordered_runs WHERE next_run_id IS NULL
