-- uses: capture_statuses, markup_rows
SELECT page_id, row_pos, row_key, cells
FROM capture_statuses JOIN markup_rows USING (doc) WHERE tag = 'tr'
