-- uses: current_statement_files
SELECT depot, CAST(m AS DATE) AS inventory_month
FROM (
    SELECT depot, unnest(generate_series(min(inventory_month), max(inventory_month), INTERVAL 1 MONTH)) AS m
    FROM current_statement_files GROUP BY depot
) cal
WHERE NOT EXISTS (
    SELECT 1 FROM current_statement_files c WHERE c.depot = cal.depot AND c.inventory_month = CAST(cal.m AS DATE)
)
