-- uses: attach_pages
WITH due AS (
    SELECT DISTINCT url, lower(regexp_extract(site_url, '://([^.]*)\.', 1)) AS tenant, kind,
        if(status = 'ready', 'stale', status) AS reason, fetched_at
    FROM attach_pages
    WHERE status <> 'ready' OR fetched_at IS NULL
        OR fetched_at < (SELECT max(fetched_at) FROM captures) - INTERVAL 336 HOURS
)
SELECT *, row_number() OVER (PARTITION BY tenant ORDER BY kind DESC, fetched_at NULLS FIRST, url) AS queue_pos
FROM due
