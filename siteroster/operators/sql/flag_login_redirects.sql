SELECT DISTINCT page_id, url, final_url,
    coalesce(contains(final_url, 'login.signon.example'), false) AS login_redirect
FROM captures
