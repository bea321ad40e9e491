-- uses: markup_items
SELECT page_id, item_pos, item_value, item_label
FROM pages JOIN markup_items ON doc = 'web ' || page_id WHERE container = 'menu'
