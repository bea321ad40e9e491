SELECT url, page_id, fetched_at, final_url, sha256(html) AS html_sha256,
    count(*) OVER (PARTITION BY url) AS capture_count
FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM captures)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC NULLS LAST, page_id DESC) = 1
