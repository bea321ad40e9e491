-- uses: group_pairs
SELECT site_a, group_a, site_b, group_b, shared_members, jaccard
FROM group_pairs
WHERE site_a < site_b AND least(size_a, size_b) >= 5
    AND 10 * shared_members >= 7 * (size_a + size_b - shared_members)
