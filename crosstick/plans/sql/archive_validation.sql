-- uses: checked_lines
SELECT DISTINCT * FROM checked_lines WHERE reason IS NOT NULL
