-- uses: current_memberships
WITH RECURSIVE led AS (
    SELECT *, min(user_uid) OVER (PARTITION BY site_url, group_uid) AS leader FROM current_memberships
), links AS (
    SELECT tenant, user_uid, leader AS other FROM led UNION SELECT tenant, leader, user_uid FROM led
), reach(tenant, user_uid, source) AS (
    SELECT DISTINCT tenant, leader, leader FROM led
    UNION
    SELECT tenant, other, source FROM reach JOIN links USING (tenant, user_uid) WHERE source < other
), placed AS (
    SELECT * FROM current_memberships
    JOIN (SELECT tenant, user_uid, min(source) AS component FROM reach GROUP BY ALL) USING (tenant, user_uid)
)
SELECT DISTINCT site_url, group_uid, tenant, component,
    count(DISTINCT (site_url, group_uid)) OVER whole AS component_groups,
    count(DISTINCT user_uid) OVER whole AS component_users
FROM placed WINDOW whole AS (PARTITION BY tenant, component)
