-- uses: matched_ledger
SELECT inventory_month, company_name, depot,
       CAST(3 - bit_count(CAST(grouping(inventory_month, company_name, depot) AS INTEGER)) AS INTEGER) AS level,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(closing_value) AS DECIMAL(28,2)) AS closing_value
FROM matched_ledger
GROUP BY ROLLUP (inventory_month, company_name, depot)
