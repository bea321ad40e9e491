-- uses: capture_statuses, html_table_rows, html_container_items
WITH grids AS (
    SELECT page_id, list((row_key, cells) ORDER BY row_pos) AS grid FROM html_table_rows GROUP BY ALL
), lists AS (
    SELECT page_id, list((container, item_value, item_label) ORDER BY container, item_pos) AS items
    FROM html_container_items GROUP BY ALL
), shown AS (
    SELECT page_id, url, fetched_at, status,
        if(status = 'ready', grid, NULL) AS grid, if(status = 'ready', items, NULL) AS items,
        row_number() OVER (PARTITION BY url ORDER BY fetched_at NULLS FIRST, page_id) AS capture_no
    FROM capture_statuses LEFT JOIN grids USING (page_id) LEFT JOIN lists USING (page_id)
), series AS (
    SELECT *, capture_no - row_number() OVER (PARTITION BY url, status, grid, items ORDER BY capture_no) AS gap
    FROM shown
)
SELECT arg_max(page_id, capture_no) AS page_id, url, max(fetched_at) AS fetched_at,
    arg_min(page_id, capture_no) AS first_page_id, count(*) AS capture_count
FROM series GROUP BY url, status, grid, items, gap
