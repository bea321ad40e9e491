-- uses: current_grants
WITH holders AS (
    SELECT site_url, group_uid, list(category_uid) AS held, count(*) OVER (PARTITION BY group_uid) AS group_sites
    FROM current_grants WHERE starts_with(group_uid, 'b0000000-') GROUP BY site_url, group_uid
), granting AS (
    SELECT group_uid, category_uid, count(*) AS granting_sites
    FROM current_grants WHERE starts_with(category_uid, 'c0000000-') GROUP BY ALL
)
SELECT site_url, group_uid, category_uid,
    if(list_contains(held, category_uid), 'extra', 'missing') AS deviation, granting_sites, group_sites
FROM holders JOIN granting USING (group_uid)
WHERE list_contains(held, category_uid) <> (2 * granting_sites > group_sites)
