-- uses: captured_sheets, attach_pages
WITH served AS (SELECT site_url FROM attach_pages WHERE kind = 'listing' AND status = 'ready')
SELECT * FROM captured_sheets SEMI JOIN served USING (site_url)
UNION ALL
SELECT site_url, 'Users', 0, ['Group UID', 'Group Name', 'User UID', 'User Name'] FROM served
UNION ALL
SELECT site_url, 'Groups', 0,
    ['Group UID', 'Group Name', 'Group Description', 'AD Group', 'Last Synchronized']
FROM served
UNION ALL
SELECT site_url, 'Categories', 0, ['Category UID', 'Category Name', 'Group UID', 'Group Name'] FROM served
