-- uses: pooled_captures
SELECT source, origin, serial, url, final_url, fetched_at, html_bytes::INT AS html_bytes
FROM pooled_captures
