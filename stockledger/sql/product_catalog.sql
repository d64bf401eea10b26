-- uses:
SELECT sno,
       regexp_replace(concat_ws(' ', item_code, item_description), ' +', ' ', 'g') AS product_name,
       CASE WHEN trim(company, ' ') = '' THEN NULL ELSE company END AS company_name
FROM product_list
