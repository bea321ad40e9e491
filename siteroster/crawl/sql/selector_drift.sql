-- uses: capture_statuses, markup_tokens
SELECT kind, id AS element_id, count(*) FILTER (status = 'not_ready') AS not_ready_pages,
    count(*) FILTER (status = 'ready') AS ready_pages,
    count(DISTINCT site_url) FILTER (status = 'not_ready') AS site_count,
    min(fetched_at) FILTER (status = 'not_ready') AS first_seen
FROM capture_statuses JOIN (SELECT DISTINCT doc, id FROM markup_tokens WHERE id <> '') USING (doc)
WHERE kind <> 'other' GROUP BY ALL HAVING not_ready_pages > 0
