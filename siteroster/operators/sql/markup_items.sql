-- The items of every page's first users list, first categories list and first menu.
-- uses: markup_elements, container_ids
WITH containers AS (
    SELECT doc, pos, end_pos, container, 'option' AS item_tag
    FROM markup_elements JOIN container_ids USING (id) WHERE tag = 'td'
    UNION ALL
    SELECT doc, pos, end_pos, 'menu', 'a' FROM markup_elements WHERE tag = 'nav'
), firsts AS (
    SELECT * FROM containers QUALIFY row_number() OVER (PARTITION BY doc, container ORDER BY pos) = 1
)
SELECT c.doc, container,
    (row_number() OVER (PARTITION BY c.doc, container ORDER BY i.pos) - 1)::INT AS item_pos,
    item_value, item_label
FROM firsts c
JOIN markup_elements i ON i.doc = c.doc AND i.tag = item_tag AND i.pos > c.pos AND i.pos < c.end_pos
WHERE item_value IS NOT NULL
