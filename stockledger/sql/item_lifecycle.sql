-- uses: statement_ledger
SELECT depot, item, min(inventory_month) AS first_month, max(inventory_month) AS last_month,
       CAST(count(DISTINCT inventory_month) AS INTEGER) AS months_present,
       CAST(date_diff('month', min(inventory_month), max(inventory_month)) + 1 - count(DISTINCT inventory_month) AS INTEGER) AS months_missing
FROM statement_ledger
GROUP BY depot, item
