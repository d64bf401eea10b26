-- uses: company_cents
SELECT company_name, first_month,
       CAST(row_number() OVER (ORDER BY first_month, company_name COLLATE "C") AS BIGINT) AS position
FROM (SELECT company_name, min(inventory_month) AS first_month FROM company_cents GROUP BY company_name) t
