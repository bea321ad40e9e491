-- uses: html_container_items
SELECT DISTINCT page_id, item_value AS user_uid
FROM html_container_items WHERE container = 'users' AND item_value <> ''
