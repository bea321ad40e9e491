-- uses: group_pairs, current_memberships
WITH RECURSIVE inside AS (
    SELECT site_a AS site_url, group_a AS group_uid, group_b AS above
    FROM group_pairs WHERE site_a = site_b AND shared_members = size_a AND size_a < size_b
), chains(site_url, group_uid, above, steps) AS (
    SELECT *, 1 FROM inside
    UNION
    SELECT c.site_url, c.group_uid, i.above, steps + 1
    FROM chains c JOIN inside i ON i.site_url = c.site_url AND i.group_uid = c.above
), longest AS (
    SELECT site_url, group_uid, above, max(steps) AS steps FROM chains GROUP BY ALL
)
SELECT site_url, group_uid, count(above) AS ancestor_count,
    coalesce(list_sort(list(above) FILTER (steps = 1)), []) AS parents, coalesce(max(steps), 0) AS depth
FROM (SELECT DISTINCT site_url, group_uid FROM current_memberships)
LEFT JOIN longest USING (site_url, group_uid) GROUP BY ALL
