-- uses: current_groups, current_memberships
WITH fed AS (
    SELECT tenant, ad_group, site_url, group_uid, list(user_uid) AS members
    FROM current_groups JOIN current_memberships USING (site_url, group_uid) WHERE ad_group <> '' GROUP BY ALL
), peers AS (
    SELECT g.*, p.members AS theirs, count(*) OVER (PARTITION BY g.site_url, g.group_uid) AS peer_count
    FROM fed g JOIN fed p USING (tenant, ad_group)
    WHERE g.site_url <> p.site_url OR g.group_uid <> p.group_uid
)
SELECT site_url, group_uid, user_uid, ad_group, peer_count, count(*) AS peers_with_user
FROM (SELECT *, unnest(theirs) AS user_uid FROM peers)
WHERE NOT list_contains(members, user_uid) GROUP BY ALL
