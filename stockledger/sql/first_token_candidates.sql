-- uses: unmatched_ledger, product_catalog
SELECT u.line_id, u.sno AS unmatched_sno, c.sno AS candidate_sno, u.depot, u.inventory_month,
       u.item, c.product_name AS candidate_product_name, c.company_name
FROM unmatched_ledger u
JOIN product_catalog c
  ON split_part(u.item, ' ', 1) = split_part(c.product_name, ' ', 1)
