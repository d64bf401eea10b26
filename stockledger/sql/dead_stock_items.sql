-- uses: depot_item_month
SELECT depot, item, min(inventory_month) AS since_month, max(inventory_month) AS last_month,
       max(closing_quantity) FILTER (WHERE rn = 1) AS closing_quantity,
       max(closing_value) FILTER (WHERE rn = 1) AS closing_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY depot, item ORDER BY inventory_month DESC) AS rn
    FROM depot_item_month
) t
WHERE rn <= 6
GROUP BY depot, item
HAVING count(*) >= 6 AND sum(issue_quantity) = 0 AND max(closing_quantity) FILTER (WHERE rn = 1) > 0
