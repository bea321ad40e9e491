-- uses: run_groups, ordered_runs
WITH listed AS (
    SELECT *, [group_name, group_description, ad_group] AS fields
    FROM run_groups JOIN ordered_runs USING (run_id, site_url)
), earlier AS (
    SELECT next_run_id AS run_id, site_url, group_uid, fields AS was FROM listed WHERE next_run_id IS NOT NULL
), later AS (
    SELECT run_id, site_url, group_uid, fields AS now FROM listed WHERE previous_run_id IS NOT NULL
)
SELECT run_id, group_uid, site_url,
    CASE WHEN was IS NULL THEN 'created' WHEN now IS NULL THEN 'deleted' ELSE 'edited' END AS action,
    [['group_name', 'group_description', 'ad_group'][n] FOR n IN [1, 2, 3] IF was[n] <> now[n]] AS changed_fields,
    was[1] AS old_name, now[1] AS new_name
FROM earlier FULL JOIN later USING (run_id, site_url, group_uid) WHERE was IS DISTINCT FROM now
