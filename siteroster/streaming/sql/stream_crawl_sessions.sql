-- uses: capture_statuses
WITH paused AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER site > 1800e6 AS opens_visit
    FROM capture_statuses WHERE kind <> 'other' AND fetched_at IS NOT NULL
    WINDOW site AS (PARTITION BY site_url ORDER BY fetched_at, page_id)
), visits AS (
    SELECT *, count(*) FILTER (opens_visit) OVER (PARTITION BY site_url ORDER BY fetched_at, page_id) AS visit
    FROM paused
)
SELECT site_url, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
    count(*) FILTER (kind = 'listing') AS listing_count, count(*) FILTER (kind = 'detail') AS detail_count,
    count(*) FILTER (status <> 'ready') AS failed_count
FROM visits GROUP BY site_url, visit
