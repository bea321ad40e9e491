-- The captures of all sources, with what their URL names and their status.
-- uses: pooled_captures, markup_tokens, container_ids
WITH named AS (
    SELECT * EXCLUDE (html), html IS NULL AS no_text,
        '(?s)^(.*?)_layouts/15/PWA/Admin/AddModifyGroup\.aspx\?groupUid=(.*)$' AS detail,
        '(?s)^(.*)_layouts/15/PWA/Admin/ManageGroups\.aspx$' AS listing
    FROM pooled_captures
)
SELECT * EXCLUDE (no_text, detail, listing),
    CASE WHEN regexp_matches(url, detail) THEN 'detail'
        WHEN regexp_matches(url, listing) THEN 'listing' ELSE 'other' END AS kind,
    CASE kind WHEN 'detail' THEN regexp_extract(url, detail, 1)
        WHEN 'listing' THEN regexp_extract(url, listing, 1) END AS site_url,
    CASE kind WHEN 'detail' THEN regexp_extract(url, detail, 2) END AS group_uid,
    coalesce(contains(final_url, 'login.signon.example'), false) AS login_redirect,
    CASE WHEN html_bytes IS NULL THEN 'missing_page'
        WHEN login_redirect THEN 'login_redirect'
        WHEN no_text THEN 'parse_error'
        WHEN kind = 'listing' AND doc NOT IN (SELECT doc FROM markup_tokens WHERE id = 'GridDataRow')
            THEN 'not_ready'
        WHEN kind = 'detail' AND doc NOT IN (
            SELECT doc FROM markup_tokens JOIN container_ids USING (id) WHERE container = 'users')
            THEN 'not_ready'
        ELSE 'ready' END AS status
FROM named
