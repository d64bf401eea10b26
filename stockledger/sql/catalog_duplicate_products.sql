-- uses: product_catalog
SELECT product_name, CAST(count(*) AS BIGINT) AS n_entries, CAST(count(DISTINCT company_name) AS BIGINT) AS n_companies,
       coalesce(list_sort(list_distinct(list(company_name) FILTER (WHERE company_name IS NOT NULL))), []) AS companies,
       CAST(count(*) FILTER (WHERE company_name IS NULL) AS BIGINT) AS blank_entries
FROM product_catalog
GROUP BY product_name
HAVING count(*) >= 2
