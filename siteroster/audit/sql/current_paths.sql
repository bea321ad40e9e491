-- uses: current_memberships, current_grants
SELECT * FROM current_memberships JOIN current_grants USING (site_url, group_uid)
