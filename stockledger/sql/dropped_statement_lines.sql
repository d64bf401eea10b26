-- uses: classified_lines
SELECT file_path, line_no, depot, inventory_month, item, reason
FROM classified_lines
WHERE reason IS NOT NULL
