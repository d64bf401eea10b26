-- uses: statement_ledger
SELECT depot, item, inventory_month, count(*) AS lines,
       CAST(sum(opening_quantity) AS BIGINT) AS opening_quantity,
       CAST(sum(receipt_quantity) AS BIGINT) AS receipt_quantity,
       CAST(sum(issue_quantity) AS BIGINT) AS issue_quantity,
       CAST(sum(closing_quantity) AS BIGINT) AS closing_quantity,
       CAST(sum(closing_value) AS DECIMAL(28,2)) AS closing_value
FROM statement_ledger
GROUP BY depot, item, inventory_month
