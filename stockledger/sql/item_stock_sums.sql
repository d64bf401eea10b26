-- uses: matched_ledger
SELECT company_name, item, count(*) AS n_rows,
       sum(CAST(opening_quantity AS BIGINT) + closing_quantity) AS stock_sum,
       CAST(sum(issue_quantity) AS BIGINT) AS total_issues,
       CAST(count(*) FILTER (WHERE CAST(opening_quantity AS BIGINT) + closing_quantity = 0) AS BIGINT) AS zero_inventory_count
FROM matched_ledger
GROUP BY company_name, item
