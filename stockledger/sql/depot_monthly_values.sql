-- uses: statement_ledger
SELECT depot, inventory_month, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(opening_value) AS DECIMAL(28,2)) AS opening_value,
       CAST(sum(receipt_value) AS DECIMAL(28,2)) AS receipt_value,
       CAST(sum(issue_value) AS DECIMAL(28,2)) AS issue_value,
       CAST(sum(closing_value) AS DECIMAL(28,2)) AS closing_value
FROM statement_ledger
GROUP BY depot, inventory_month
