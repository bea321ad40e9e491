-- uses: captured_sheets
SELECT sheet, line_no, fields
FROM captured_sheets WHERE site_url = 'https://velmorra.sharepoint.example/sites/central/'
