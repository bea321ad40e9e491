-- uses: capture_statuses
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, kind, count(*) AS capture_count,
    count(*) FILTER (status = 'ready') AS ready_count,
    count(*) FILTER (status = 'missing_page') AS missing_count,
    count(*) FILTER (status = 'login_redirect') AS login_count,
    count(*) FILTER (status = 'not_ready') AS not_ready_count
FROM capture_statuses WHERE fetched_at IS NOT NULL GROUP BY ALL
