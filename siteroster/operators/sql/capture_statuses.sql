-- The distinct rows of captures, with their status and whether they are their URL's latest.
-- uses: pooled_statuses
SELECT serial AS page_id, * EXCLUDE (source, trust, origin, serial),
    row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC NULLS LAST, serial DESC) = 1 AS is_latest
FROM pooled_statuses WHERE source = 'parquet'
