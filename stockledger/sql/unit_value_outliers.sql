-- uses: statement_ledger
SELECT line_id, depot, inventory_month, item, unit_value, median, unit_value / median AS ratio
FROM (
    SELECT line_id, depot, inventory_month, item, CAST(closing_value AS DOUBLE) / closing_quantity AS unit_value,
           median(CAST(closing_value AS DOUBLE) / closing_quantity) OVER (PARTITION BY item) AS median
    FROM statement_ledger
    WHERE closing_quantity > 0 AND closing_value > 0
) t
WHERE unit_value / median > 3 OR unit_value / median < 1.0 / 3
