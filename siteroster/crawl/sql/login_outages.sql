-- uses: capture_statuses
WITH visits AS (
    SELECT *, lead(fetched_at) OVER site AS next_at, row_number() OVER site AS visit_no,
        row_number() OVER (PARTITION BY site_url, login_redirect ORDER BY fetched_at, page_id) AS flag_no
    FROM capture_statuses WHERE kind <> 'other' AND fetched_at IS NOT NULL
    WINDOW site AS (PARTITION BY site_url ORDER BY fetched_at, page_id)
)
SELECT site_url, arg_min(page_id, visit_no) AS first_page_id, min(fetched_at) AS started_at,
    max(fetched_at) AS ended_at, count(*) AS capture_count, count(DISTINCT url) AS url_count,
    arg_max_null(next_at, visit_no) AS recovered_at
FROM visits WHERE login_redirect GROUP BY site_url, visit_no - flag_no
