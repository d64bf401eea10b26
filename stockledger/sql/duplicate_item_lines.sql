-- uses: ledger_lines
SELECT file_path, item, min(depot) AS depot, min(inventory_month) AS inventory_month, CAST(count(*) AS BIGINT) AS n_lines,
       count(DISTINCT (opening_quantity, opening_value, receipt_quantity, receipt_value, issue_quantity, issue_value,
                       closing_quantity, closing_value, stale_stock)) = 1 AS identical,
       list(line_id ORDER BY line_id) AS line_ids
FROM ledger_lines
GROUP BY file_path, item
HAVING count(*) >= 2
