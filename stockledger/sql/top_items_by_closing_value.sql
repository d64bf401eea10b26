-- uses: statement_ledger
SELECT inventory_month, item, closing_value, rank
FROM (
    SELECT inventory_month, item, closing_value,
           CAST(rank() OVER (PARTITION BY inventory_month ORDER BY closing_value DESC) AS INTEGER) AS rank
    FROM (
        SELECT inventory_month, item, CAST(sum(closing_value) AS DECIMAL(28,2)) AS closing_value
        FROM statement_ledger GROUP BY inventory_month, item
    ) s
) t
WHERE rank <= 10
