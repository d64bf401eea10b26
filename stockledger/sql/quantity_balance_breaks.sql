-- uses: statement_ledger
SELECT line_id, depot, inventory_month, item, opening_quantity, receipt_quantity, issue_quantity, closing_quantity,
       CAST(closing_quantity AS BIGINT) - (CAST(opening_quantity AS BIGINT) + receipt_quantity - issue_quantity) AS difference
FROM statement_ledger
WHERE CAST(closing_quantity AS BIGINT) <> CAST(opening_quantity AS BIGINT) + receipt_quantity - issue_quantity
