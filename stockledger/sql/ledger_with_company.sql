-- uses: statement_ledger, product_catalog
SELECT l.line_id, c.sno, c.company_name, l.depot, l.inventory_month, l.item,
       l.opening_quantity, l.opening_value, l.receipt_quantity, l.receipt_value,
       l.issue_quantity, l.issue_value, l.closing_quantity, l.closing_value, l.stale_stock
FROM statement_ledger l
LEFT JOIN product_catalog c ON l.item = c.product_name
