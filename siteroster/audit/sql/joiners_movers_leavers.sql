-- uses: run_memberships, ordered_runs
WITH held AS (
    SELECT run_id, next_run_id, user_uid, list_sort(list(group_uid)) AS group_uids
    FROM run_memberships JOIN ordered_runs USING (run_id) GROUP BY ALL
), compared AS (
    SELECT * FROM (SELECT next_run_id AS run_id, user_uid, group_uids AS was FROM held)
    FULL JOIN (SELECT run_id, user_uid, group_uids AS now FROM held) USING (run_id, user_uid)
)
SELECT run_id, site_url, saved_at, previous_run_id,
    count(user_uid) FILTER (was IS NULL) AS joiners, count(user_uid) FILTER (was <> now) AS movers,
    count(user_uid) FILTER (now IS NULL) AS leavers, count(user_uid) FILTER (was = now) AS stayers
FROM ordered_runs LEFT JOIN compared USING (run_id) WHERE previous_run_id IS NOT NULL GROUP BY ALL
