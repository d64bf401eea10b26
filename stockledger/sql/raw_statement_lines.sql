-- uses: raw_lines
SELECT depot, file_path, line_no, inventory_month, item, opening_quantity, opening_value,
       receipt_quantity, receipt_value, issue_quantity, issue_value, closing_quantity,
       closing_value, stale_stock
FROM raw_lines
