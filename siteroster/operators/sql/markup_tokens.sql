-- Every tag or comment of every page, with its attributes and the text after it, decoded.
-- uses: pooled_captures
WITH docs AS (
    SELECT doc, html FROM pooled_captures UNION ALL SELECT 'web ' || page_id, html FROM pages
), visible AS (
    SELECT doc, regexp_replace(html,
        '(?is)<!--.*?(-->|$)|<script\b.*?(</script>|$)|<style\b.*?(</style>|$)', '<wbr>', 'g') AS html
    FROM docs
), cut AS (
    SELECT doc, string_split(regexp_replace(html,
        '<(/?[a-zA-Z][^\s/>]*)((?:[^>"'']|"[^"]*"|''[^'']*'')*)>',
        chr(1) || '\1' || chr(2) || '\2' || chr(2), 'g'), chr(1))[2:] AS tokens
    FROM visible
), tokens AS (
    SELECT doc, generate_subscripts(tokens, 1) AS pos, string_split(unnest(tokens), chr(2)) AS parts
    FROM cut
), attributed AS (
    SELECT *, [regexp_extract(found, '(?s)^([^=]+)=?(?:["''](.*).|(.*))$', ['name', 'quoted', 'bare'])
        FOR found IN regexp_extract_all(parts[2], '[^\s=]+(="[^"]*"|=''[^'']*''|=\S*)?')] AS attributes
    FROM tokens
), raw AS (
    SELECT doc, pos, lower(parts[1]) AS tag, list_append([
        [a.quoted || a.bare FOR a IN attributes IF lower(a.name) = wanted][1]
        FOR wanted IN ['id', 'rowid', 'value', 'href']], parts[3]) AS texts
    FROM attributed
), decoded AS (
    SELECT doc, pos, tag, [CASE WHEN NOT contains(text, '&') THEN text ELSE array_to_string([
        CASE WHEN regexp_full_match(piece, '&#\d+;') THEN chr(piece[3:-2]::INT)
            WHEN regexp_full_match(piece, '&#x[[:xdigit:]]+;') THEN chr(('0' || piece[3:-2])::INT)
            ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"',
                '&nbsp;': chr(160), '&eacute;': 'é', '&hellip;': '…'}[piece], piece) END
        FOR piece IN regexp_extract_all(text, '&#?\w+;|[^&]+|&')], '') END FOR text IN texts] AS texts
    FROM raw
)
SELECT doc, pos, tag, texts[1] AS id, texts[2] AS row_key, texts[3] AS value, texts[4] AS href,
    texts[5] AS text
FROM decoded
