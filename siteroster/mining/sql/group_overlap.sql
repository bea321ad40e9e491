-- uses: group_pairs, current_grants
WITH granted AS (
    SELECT site_url, group_uid, list_sort(list(category_uid)) AS held FROM current_grants GROUP BY ALL
)
SELECT site_a AS site_url, group_a, group_b, size_a, size_b, shared_members, jaccard,
    a.held IS NOT DISTINCT FROM b.held AS same_categories
FROM group_pairs
LEFT JOIN granted a ON a.site_url = site_a AND a.group_uid = group_a
LEFT JOIN granted b ON b.site_url = site_b AND b.group_uid = group_b
WHERE site_a = site_b AND group_a < group_b AND jaccard >= 0.5
