-- The distinct captures of all sources. A doc names one page of HTML.
-- uses: feed_records, file_records
SELECT DISTINCT 'parquet ' || page_id AS doc, 'parquet' AS source, 2 AS trust,
    NULL::VARCHAR AS origin, page_id AS serial, url, final_url, fetched_at, html,
    strlen(html) AS html_bytes
FROM captures
UNION ALL
SELECT 'jsonl ' || line_id, 'jsonl', 1, NULL, line_id, url, final_url, fetched_at, html, strlen(html)
FROM feed_records WHERE accepted
UNION ALL
SELECT 'files ' || file_path, 'files', 0, file_path, NULL, url, final_url, fetched_at, html, html_bytes
FROM file_records WHERE outcome <> 'unlisted'
