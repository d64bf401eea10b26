-- uses: current_statement_files
SELECT l.line_id, l.file_id, l.depot, c.file_path, l.line_no, c.inventory_month,
       nullif(l.item, '') AS item,
       nullif(l.opening_quantity, '') AS opening_quantity,
       nullif(l.opening_value, '') AS opening_value,
       nullif(l.receipt_quantity, '') AS receipt_quantity,
       nullif(l.receipt_value, '') AS receipt_value,
       nullif(l.issue_quantity, '') AS issue_quantity,
       nullif(l.issue_value, '') AS issue_value,
       nullif(l.closing_quantity, '') AS closing_quantity,
       nullif(l.closing_value, '') AS closing_value,
       nullif(l.stale_stock, '') AS stale_stock
FROM statement_lines l
JOIN current_statement_files c ON l.file_id = c.file_id
