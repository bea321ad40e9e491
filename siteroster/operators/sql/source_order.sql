-- uses: group_users
SELECT *, row_number() OVER (PARTITION BY site_url ORDER BY group_pos, item_pos) - 1 AS source_pos
FROM group_users
