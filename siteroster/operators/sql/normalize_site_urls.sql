SELECT entry_id, raw_url, rtrim(regexp_replace(raw_url,
    '^[\pZ\x09-\x0D\x1C-\x1F\x85]+|[\pZ\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'), '/') || '/' AS site_url
FROM sites
