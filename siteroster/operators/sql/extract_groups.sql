-- uses: filter_grid_rows
SELECT site_url, row_key AS group_uid, cells[2] AS group_name, cells[3] AS group_description,
    cells[4] AS ad_group, cells[5] AS last_synchronized, row_pos AS group_pos
FROM filter_grid_rows
