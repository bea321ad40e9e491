-- uses: capture_statuses
SELECT page_id, kind, site_url, group_uid, login_redirect, status FROM capture_statuses
