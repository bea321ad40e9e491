-- The runs, with their tenant and their place among the runs of their site.
SELECT *, lower(regexp_extract(site_url, '://([^.]*)\.', 1)) AS tenant,
    make_timestamp(epoch_us(saved_at))::DATE AS saved_on,
    row_number() OVER site AS run_no, lag(run_id) OVER site AS previous_run_id,
    lead(run_id) OVER site AS next_run_id, lead(saved_at) OVER site AS next_saved_at
FROM export_runs
WINDOW site AS (PARTITION BY site_url ORDER BY saved_at, run_id)
