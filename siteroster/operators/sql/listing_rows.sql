-- The grid rows of the listing pages in use.
-- uses: listing_requests, page_readiness, html_table_rows
SELECT l.site_url, row_pos, row_key, cells
FROM listing_requests l JOIN page_readiness USING (page_id) JOIN html_table_rows USING (page_id)
WHERE status = 'ready'
