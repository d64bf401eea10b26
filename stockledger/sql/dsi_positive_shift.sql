-- uses: days_sales_of_inventory
SELECT *, CASE WHEN (SELECT min(days_sales_of_inventory) FROM days_sales_of_inventory) <= 0
               THEN days_sales_of_inventory + abs((SELECT min(days_sales_of_inventory) FROM days_sales_of_inventory)) + 1
               ELSE days_sales_of_inventory END AS days_sales_of_inventory_adjusted
FROM days_sales_of_inventory
