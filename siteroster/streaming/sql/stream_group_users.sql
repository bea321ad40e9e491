-- uses: group_users
SELECT * FROM group_users
