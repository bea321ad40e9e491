SELECT user_uid, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM export_users WHERE user_uid <> '' GROUP BY user_uid QUALIFY row_estimate * 500 >= total_rows
