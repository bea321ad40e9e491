-- The groups on every page, each with the path of its detail page below the site.
-- uses: markup_rows
SELECT doc, row_key AS group_uid, cells[2] AS group_name, cells[3] AS group_description,
    cells[4] AS ad_group, cells[5] AS last_synchronized, row_pos AS group_pos,
    '_layouts/15/PWA/Admin/AddModifyGroup.aspx?groupUid=' || row_key AS detail_path
FROM markup_rows WHERE tag = 'tr' AND len(cells) >= 5 AND row_key <> ''
