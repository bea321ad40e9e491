-- uses: listing_rows
SELECT * FROM listing_rows WHERE len(cells) >= 5 AND row_key <> ''
