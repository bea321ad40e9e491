-- uses: current_runs, current_groups, current_memberships
WITH scopes AS (
    SELECT site_url, unnest(['site', 'tenant', 'all']) AS level, unnest([site_url, tenant, '']) AS scope
    FROM current_runs
    UNION ALL
    SELECT NULL, 'all', ''
), listed AS (
    SELECT level, scope, count(DISTINCT site_url) AS site_count, count(group_uid) AS group_count
    FROM scopes LEFT JOIN current_groups USING (site_url) GROUP BY ALL
), held AS (
    SELECT level, scope, count(user_uid) AS membership_count, count(DISTINCT user_uid) AS user_count
    FROM scopes LEFT JOIN current_memberships USING (site_url) GROUP BY ALL
)
SELECT * FROM listed JOIN held USING (level, scope)
