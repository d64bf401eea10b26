-- uses: company_turnover
SELECT inventory_month, company_name, inventory_turnover_ratio,
       CAST(rank() OVER (PARTITION BY inventory_month ORDER BY inventory_turnover_ratio DESC) AS INTEGER) AS rank,
       CAST(count(*) OVER (PARTITION BY inventory_month) AS INTEGER) AS n_companies
FROM company_turnover
WHERE inventory_turnover_ratio IS NOT NULL
