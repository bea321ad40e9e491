-- uses: run_memberships, ordered_runs
WITH held AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY site_url, group_uid, user_uid ORDER BY run_no) AS absences
    FROM run_memberships JOIN ordered_runs USING (run_id, site_url)
)
SELECT site_url, group_uid, user_uid, arg_min(run_id, run_no) AS first_run_id, min(saved_at) AS valid_from,
    arg_max_null(next_saved_at, run_no) AS valid_to, count(*) AS run_count
FROM held GROUP BY site_url, group_uid, user_uid, absences
