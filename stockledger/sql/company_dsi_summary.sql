-- uses: days_sales_of_inventory
SELECT company_name, CAST(count(*) AS BIGINT) AS n_items,
       CAST(count(*) FILTER (WHERE days_sales_of_inventory = 0) AS BIGINT) AS n_zero,
       CAST(count(*) FILTER (WHERE days_sales_of_inventory < 0) AS BIGINT) AS n_negative,
       avg(days_sales_of_inventory) AS mean_dsi, max(days_sales_of_inventory) AS max_dsi
FROM days_sales_of_inventory
GROUP BY company_name
