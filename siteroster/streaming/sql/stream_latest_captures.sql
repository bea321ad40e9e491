-- uses: latest_captures
SELECT * EXCLUDE (capture_count) FROM latest_captures
