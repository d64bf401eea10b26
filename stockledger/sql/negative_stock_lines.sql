-- uses: statement_ledger
SELECT line_id, depot, inventory_month, item, closing_quantity, closing_value
FROM statement_ledger
WHERE closing_quantity < 0 OR closing_value < 0
