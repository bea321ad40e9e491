-- uses: listing_rows, filter_grid_rows
SELECT site_url, row_pos, row_key, len(cells)::INT AS cell_count, cells[2] AS group_name,
    CASE WHEN len(cells) < 5 THEN 'too_few_cells'
        WHEN row_key IS NULL THEN 'missing_rowid' ELSE 'empty_rowid' END AS reason
FROM listing_rows ANTI JOIN filter_grid_rows USING (site_url, row_pos)
