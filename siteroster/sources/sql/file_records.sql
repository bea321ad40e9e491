-- Every name in the folder or the manifest, with its text if its bytes are UTF-8.
SELECT file_path, url, final_url, fetched_at,
    CASE WHEN url IS NULL THEN 'unlisted'
        WHEN file_bytes IS NULL THEN 'missing_file'
        WHEN try(decode(file_bytes)) IS NULL THEN 'bad_encoding'
        ELSE 'ok' END AS outcome,
    CASE WHEN outcome = 'ok' THEN regexp_replace(try(decode(file_bytes)), '^\x{FEFF}', '') END AS html,
    octet_length(file_bytes) - if(starts_with(hex(file_bytes), 'EFBBBF'), 3, 0) AS html_bytes
FROM (SELECT DISTINCT * FROM capture_manifest) FULL JOIN capture_files USING (file_path)
