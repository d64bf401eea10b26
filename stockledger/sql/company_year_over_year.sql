-- uses: company_cents
SELECT company_name, inventory_month, c / 100.0 AS closing_value, p / 100.0 AS prior_closing_value,
       CASE WHEN p IS NULL OR p = 0 THEN NULL ELSE sign(n) * sign(d) * ((200 * abs(n) + abs(d)) // (2 * abs(d))) / 100.0 END AS yoy_percent
FROM (
    SELECT a.company_name, a.inventory_month, a.c, b.c AS p, 100 * (a.c - b.c) AS n, b.c AS d
    FROM company_cents a
    LEFT JOIN company_cents b
      ON a.company_name = b.company_name AND b.inventory_month = CAST(a.inventory_month - INTERVAL 12 MONTH AS DATE)
) t
