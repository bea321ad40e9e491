WITH folders AS (
    SELECT site_url, list(DISTINCT snapshot_name) AS taken FROM export_runs GROUP BY site_url
)
SELECT site_url,
    [name FOR name IN [if(n = 0, 'out', 'out_' || n) FOR n IN range(len(taken) + 1)]
        IF NOT list_contains(taken, name)][1] AS next_name,
    len(taken) AS names_taken
FROM folders
