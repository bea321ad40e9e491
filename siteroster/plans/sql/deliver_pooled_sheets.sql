-- uses: extract_all_sources, listing_requests
WITH records AS (
    SELECT site_url, group_pos, item_pos, if(relation = 'categories', details[2], '') AS sort_name,
        CASE relation WHEN 'users' THEN 'Users' WHEN 'groups' THEN 'Groups'
            WHEN 'categories' THEN 'Categories' END AS sheet,
        if(relation = 'categories', details || [group_uid, group_name], [group_uid, group_name] || details)
            AS fields
    FROM extract_all_sources WHERE relation <> 'errors'
), failed AS (
    SELECT DISTINCT site_url, group_uid, details[1] AS url, details[2] AS stage, details[3] AS reason
    FROM extract_all_sources WHERE relation = 'errors' AND site_url IS NOT NULL
), failures AS (
    SELECT site_url, group_pos, NULL, '', 'Failures',
        [stage, coalesce(group_uid, ''), coalesce(group_name, ''), url, reason]
    FROM failed LEFT JOIN (FROM extract_all_sources WHERE relation = 'groups') USING (site_url, group_uid)
), headers (sheet, fields) AS (
    VALUES ('Users', ['Group UID', 'Group Name', 'User UID', 'User Name']),
        ('Groups', ['Group UID', 'Group Name', 'Group Description', 'AD Group', 'Last Synchronized']),
        ('Categories', ['Category UID', 'Category Name', 'Group UID', 'Group Name']),
        ('Failures', ['Stage', 'Group UID', 'Group Name', 'URL', 'Reason'])
)
SELECT site_url, sheet,
    row_number() OVER (PARTITION BY site_url, sheet ORDER BY sort_name, group_pos, item_pos) AS line_no,
    fields
FROM (FROM records UNION ALL FROM failures)
UNION ALL
SELECT site_url, sheet, 0, fields FROM listing_requests, headers
WHERE sheet = 'Failures' OR site_url NOT IN (SELECT site_url FROM failed WHERE stage = 'listing')
