-- The items of both lists on every group's ready detail page.
-- uses: extract_groups, attach_pages, html_container_items
SELECT site_url, group_uid, group_name, group_pos, container, item_pos, item_value, item_label
FROM extract_groups
JOIN attach_pages USING (site_url, group_pos) JOIN html_container_items USING (page_id)
WHERE status = 'ready'
