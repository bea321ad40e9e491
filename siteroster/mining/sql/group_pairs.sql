-- Every ordered pair of groups, on any sites, that share a member.
-- uses: current_memberships
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY site_url, group_uid) AS size FROM current_memberships
)
SELECT a.site_url AS site_a, a.group_uid AS group_a, b.site_url AS site_b, b.group_uid AS group_b,
    a.size AS size_a, b.size AS size_b, count(*) AS shared_members,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b USING (user_uid)
GROUP BY a.site_url, a.group_uid, b.site_url, b.group_uid, a.size, b.size
