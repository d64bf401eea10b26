-- uses: product_catalog, statement_ledger
SELECT sno, product_name, company_name
FROM product_catalog c
WHERE company_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM statement_ledger l WHERE l.item = c.product_name)
