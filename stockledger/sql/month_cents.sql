-- uses: company_cents
SELECT inventory_month, sum(o) AS o, sum(r) AS r, sum(i) AS i, sum(c) AS c
FROM company_cents
GROUP BY inventory_month
