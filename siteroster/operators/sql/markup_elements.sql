-- The table, list and link elements of every page: where each ends, and its text in both forms.
-- uses: markup_tokens
WITH nested AS (
    SELECT *,
        sum((tag = 'table')::INT - (tag = '/table')::INT) OVER page + (tag = '/table')::INT AS tables,
        sum((tag = 'ul')::INT - (tag = '/ul')::INT) OVER page + (tag = '/ul')::INT AS lists
    FROM markup_tokens
    WINDOW page AS (PARTITION BY doc ORDER BY pos)
), spans AS (
    SELECT doc, pos, tag, id, row_key, value, href, coalesce(CASE tag
        WHEN 'td' THEN min(pos) FILTER (tag IN ('td', 'th', 'tr', '/td', '/tr', '/table')) OVER grid
        WHEN 'tr' THEN min(pos) FILTER (tag IN ('tr', '/tr', '/table')) OVER grid
        WHEN 'li' THEN min(pos) FILTER (tag IN ('li', '/li', '/ul')) OVER list
        WHEN 'ul' THEN min(pos) FILTER (tag = '/ul') OVER list
        WHEN 'option' THEN
            min(pos) FILTER (tag IN ('option', '/option', '/optgroup', '/select', '/td')) OVER page
        WHEN 'a' THEN min(pos) FILTER (tag IN ('/a', 'li', '/li', '/nav')) OVER page
        WHEN 'nav' THEN min(pos) FILTER (tag = '/nav') OVER page
        END, count(*) OVER (PARTITION BY doc) + 1) AS end_pos
    FROM nested
    WINDOW grid AS (PARTITION BY doc, tables ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING),
        list AS (PARTITION BY doc, lists ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING),
        page AS (PARTITION BY doc ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
    QUALIFY tag IN ('td', 'tr', 'li', 'ul', 'option', 'a', 'nav')
), gathered AS (
    SELECT e.* EXCLUDE (piece_pos), list(t.text ORDER BY t.pos) AS pieces
    FROM (SELECT *, unnest(range(pos, end_pos)) AS piece_pos FROM spans) e
    JOIN markup_tokens t ON t.doc = e.doc AND t.pos = e.piece_pos
    GROUP BY ALL
), stripped AS (
    SELECT *, [regexp_replace(text, '^[\pZ\x09-\x0D\x1C-\x1F\x85]+|[\pZ\x09-\x0D\x1C-\x1F\x85]+$', '', 'g')
        FOR text IN [if(tag = 'a', href, value), array_to_string(pieces, '')] || pieces] AS texts
    FROM gathered
)
SELECT doc, pos, end_pos, tag, id, row_key, texts[1] AS item_value, texts[2] AS item_label,
    array_to_string(texts[3:], '') AS cell_text
FROM stripped
