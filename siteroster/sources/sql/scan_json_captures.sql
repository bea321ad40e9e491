-- uses: feed_records
SELECT * EXCLUDE (html), sha256(html) AS html_sha256 FROM feed_records
