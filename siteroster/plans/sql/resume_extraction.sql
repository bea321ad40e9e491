-- uses: extract_memberships
SELECT * FROM extract_memberships
