-- uses: matched_ledger
SELECT company_name, inventory_month, CAST(count(DISTINCT item) AS BIGINT) AS n_items,
       CAST(count(DISTINCT depot) AS BIGINT) AS n_depots, CAST(count(*) AS BIGINT) AS lines
FROM matched_ledger
GROUP BY company_name, inventory_month
