-- uses: extract_groups, latest_captures
SELECT site_url, group_pos, group_uid, url, page_id
FROM (
    SELECT *, site_url || '_layouts/15/PWA/Admin/AddModifyGroup.aspx?groupUid=' || group_uid AS url
    FROM extract_groups
) LEFT JOIN latest_captures USING (url)
