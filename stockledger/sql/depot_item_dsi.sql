-- uses: statement_ledger
SELECT depot, item, CAST(stock_sum AS DOUBLE) / (2 * n_rows) AS average_inventory, total_issues,
       zero_inventory_count, sign(n) * sign(d) * ((200 * abs(n) + abs(d)) // (2 * abs(d))) / 100.0 AS days_sales_of_inventory
FROM (
    SELECT *, stock_sum * 365 AS n, 2 * n_rows * total_issues AS d
    FROM (
        SELECT depot, item, count(*) AS n_rows,
               sum(CAST(opening_quantity AS BIGINT) + closing_quantity) AS stock_sum,
               CAST(sum(issue_quantity) AS BIGINT) AS total_issues,
               CAST(count(*) FILTER (WHERE CAST(opening_quantity AS BIGINT) + closing_quantity = 0) AS BIGINT) AS zero_inventory_count
        FROM statement_ledger
        GROUP BY depot, item
    ) s
    WHERE total_issues <> 0
) t
