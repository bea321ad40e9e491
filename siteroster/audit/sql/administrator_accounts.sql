-- uses: current_memberships
WITH admins AS (
    SELECT *, count(*) OVER (PARTITION BY site_url) AS colleagues
    FROM current_memberships WHERE group_uid = 'b0000000-0000-4000-8000-000000000001'
), members AS (
    SELECT tenant, user_uid, count(DISTINCT site_url) AS member_sites FROM current_memberships GROUP BY ALL
)
SELECT tenant, user_uid, count(*) AS admin_sites, count(*) FILTER (colleagues = 1) AS sole_admin_sites,
    member_sites, count(*) OVER (PARTITION BY user_uid) - 1 AS other_tenants
FROM admins JOIN members USING (tenant, user_uid) GROUP BY tenant, user_uid, member_sites
