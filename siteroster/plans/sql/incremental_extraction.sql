-- uses: capture_statuses, listing_requests, markup_groups, markup_items
WITH arrivals AS (
    SELECT page_id, date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS arrived
    FROM captures
), usable AS (
    SELECT week_start, url, doc
    FROM (SELECT DISTINCT arrived AS week_start FROM arrivals)
    JOIN arrivals ON arrived <= week_start JOIN capture_statuses USING (page_id)
    QUALIFY status = 'ready' AND row_number() OVER (
        PARTITION BY week_start, url ORDER BY fetched_at DESC NULLS LAST, page_id DESC) = 1
)
SELECT l.week_start, site_url, count(*) AS user_rows, count(DISTINCT group_uid) AS group_count,
    count(DISTINCT nullif(item_value, '')) AS user_count
FROM listing_requests JOIN usable l USING (url) JOIN markup_groups USING (doc)
JOIN usable d ON d.week_start = l.week_start AND d.url = site_url || detail_path
JOIN markup_items i ON i.doc = d.doc AND container = 'users'
GROUP BY ALL
