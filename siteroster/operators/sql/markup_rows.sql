-- The grid rows and the lists of every page, with their cells.
-- uses: markup_elements
SELECT r.doc, r.tag, (row_number() OVER (PARTITION BY r.doc, r.tag ORDER BY r.pos) - 1)::INT AS row_pos,
    r.row_key, coalesce(list(c.cell_text ORDER BY c.pos) FILTER (c.pos IS NOT NULL), []) AS cells
FROM markup_elements r
LEFT JOIN markup_elements c
    ON c.doc = r.doc AND c.tag = if(r.tag = 'tr', 'td', 'li') AND c.pos > r.pos AND c.pos < r.end_pos
WHERE r.tag = 'ul' OR r.tag = 'tr' AND r.id = 'GridDataRow'
GROUP BY r.doc, r.tag, r.pos, r.row_key
