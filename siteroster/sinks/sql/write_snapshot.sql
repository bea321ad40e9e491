-- uses: sheet_rows, ordered_runs
WITH saved AS (
    SELECT 1 AS save_no, run_id, site_url FROM ordered_runs WHERE previous_run_id IS NULL
    UNION ALL
    SELECT 2, run_id, site_url FROM ordered_runs WHERE next_run_id IS NULL
), texts AS (
    SELECT save_no, sheet, site_url, list_append(fields, site_url) AS texts
    FROM sheet_rows JOIN saved USING (run_id, site_url)
), saves AS (
    SELECT *, unnest(['Users', 'Groups', 'Categories']) AS sheet
    FROM (VALUES (1, 'out_1'), (2, 'out_3'), (3, 'out_4')) AS names(save_no, snapshot_name)
)
SELECT save_no, sheet, snapshot_name, count(site_url) AS row_count, count(DISTINCT site_url) AS site_count,
    coalesce(sum(len([1 FOR text IN texts IF text IS NULL])), 0)::BIGINT AS null_values,
    coalesce(sum(len([1 FOR text IN texts IF text = ''])), 0)::BIGINT AS empty_values
FROM saves LEFT JOIN texts USING (save_no, sheet) GROUP BY ALL
