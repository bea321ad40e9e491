-- DuckDB lower-cases letter by letter, so the two special cases of Unicode are spelled out.
-- uses: ordered_runs
WITH RECURSIVE names AS (
    SELECT DISTINCT tenant, user_uid, trim(regexp_replace(
        lower(regexp_replace(replace(nfc_normalize(user_name), 'İ', 'i' || chr(775)),
            '(\pL)Σ(\PL|$)', '\1ς\2', 'g')),
        '[\pZ\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g')) AS name
    FROM export_users JOIN ordered_runs USING (run_id, site_url) WHERE user_uid <> ''
), links AS (
    SELECT DISTINCT tenant, a.user_uid, b.user_uid AS other
    FROM names a JOIN names b USING (tenant, name) WHERE name <> ''
), reach(tenant, user_uid, source) AS (
    SELECT DISTINCT tenant, user_uid, user_uid FROM names
    UNION
    SELECT tenant, other, source FROM reach JOIN links USING (tenant, user_uid) WHERE source < other
)
SELECT tenant, user_uid, min(source) AS cluster_uid,
    count(*) OVER (PARTITION BY tenant, min(source)) AS cluster_size
FROM reach GROUP BY tenant, user_uid
