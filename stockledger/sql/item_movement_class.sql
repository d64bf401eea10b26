-- uses: days_sales_of_inventory
SELECT company_name, item, days_sales_of_inventory, position, n_items,
       CASE WHEN 3 * position <= n_items THEN 'fast' WHEN 3 * position > 2 * n_items THEN 'slow' ELSE 'normal' END AS movement
FROM (
    SELECT company_name, item, days_sales_of_inventory,
           row_number() OVER (PARTITION BY company_name ORDER BY days_sales_of_inventory, item) AS position,
           count(*) OVER (PARTITION BY company_name) AS n_items
    FROM days_sales_of_inventory WHERE days_sales_of_inventory >= 0
) t
UNION ALL
SELECT company_name, item, days_sales_of_inventory, NULL::BIGINT, NULL::BIGINT, 'check'
FROM days_sales_of_inventory WHERE days_sales_of_inventory < 0
