-- uses: markup_rows
SELECT page_id, row_pos, cells FROM pages JOIN markup_rows ON doc = 'web ' || page_id WHERE tag = 'ul'
