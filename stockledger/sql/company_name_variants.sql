-- uses: product_catalog
SELECT company_name, first_value(company_name) OVER (PARTITION BY key ORDER BY n_entries DESC, company_name) AS canonical,
       n_entries, count(*) OVER (PARTITION BY key) AS n_variants
FROM (
    SELECT company_name, CAST(count(*) AS BIGINT) AS n_entries,
           trim(regexp_replace(regexp_replace(upper(company_name), '[.,]', '', 'g'), '\s+', ' ', 'g')) AS key
    FROM product_catalog WHERE company_name IS NOT NULL GROUP BY company_name
) t
QUALIFY count(*) OVER (PARTITION BY key) >= 2
