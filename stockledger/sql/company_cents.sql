-- uses: matched_ledger
SELECT company_name, inventory_month,
       sum(CAST(opening_value * 100 AS BIGINT)) AS o,
       sum(CAST(receipt_value * 100 AS BIGINT)) AS r,
       sum(CAST(issue_value * 100 AS BIGINT)) AS i,
       sum(CAST(closing_value * 100 AS BIGINT)) AS c
FROM matched_ledger
GROUP BY company_name, inventory_month
