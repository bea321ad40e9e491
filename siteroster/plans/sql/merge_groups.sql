-- uses: current_groups, extract_groups, attach_pages
WITH stored AS (
    SELECT site_url, group_uid, [group_name, group_description, ad_group, last_synchronized] AS was
    FROM current_groups
), fresh AS (
    SELECT site_url, group_uid,
        arg_min([group_name, group_description, ad_group, last_synchronized], group_pos) AS now
    FROM extract_groups GROUP BY ALL
)
SELECT site_url, group_uid,
    CASE WHEN was IS NULL THEN 'inserted' WHEN now = was THEN 'unchanged' WHEN now <> was THEN 'updated'
        WHEN site_url IN (SELECT site_url FROM attach_pages WHERE kind = 'listing' AND status = 'ready')
            THEN 'deleted'
        ELSE 'kept' END AS action,
    coalesce(now, was)[1] AS group_name, coalesce(now, was)[2] AS group_description,
    coalesce(now, was)[3] AS ad_group, coalesce(now, was)[4] AS last_synchronized
FROM stored FULL JOIN fresh USING (site_url, group_uid)
