-- uses: current_memberships
SELECT site_url, group_uid, user_uid, tenant,
    row_number() OVER (PARTITION BY tenant ORDER BY
        sha256(concat_ws('|', 'review-1', site_url, group_uid, user_uid)), site_url, group_uid, user_uid) AS draw_no,
    count(*) OVER (PARTITION BY tenant) AS population
FROM current_memberships QUALIFY draw_no <= ceil(population / 20)
