-- uses: capture_statuses, markup_items
SELECT page_id, container, item_pos, item_value, item_label
FROM capture_statuses JOIN markup_items USING (doc) WHERE container <> 'menu'
