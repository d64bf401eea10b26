-- uses: ledger_with_company
SELECT line_id, sno, depot, inventory_month, item, opening_quantity, opening_value,
       receipt_quantity, receipt_value, issue_quantity, issue_value, closing_quantity,
       closing_value, stale_stock
FROM ledger_with_company
WHERE company_name IS NULL
