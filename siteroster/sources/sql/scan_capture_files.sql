-- uses: file_records
SELECT * EXCLUDE (html, html_bytes), length(html)::INT AS html_length, sha256(html) AS html_sha256
FROM file_records
