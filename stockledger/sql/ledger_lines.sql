-- uses: classified_lines
SELECT line_id, depot, inventory_month,
       regexp_replace(trim(item, ' '), ' +', ' ', 'g') AS item,
       CASE WHEN opening_quantity IS NULL OR opening_quantity = '-' THEN 0
            WHEN regexp_matches(regexp_replace(opening_quantity, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
            THEN coalesce(try_cast(regexp_extract(regexp_replace(opening_quantity, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+') AS INTEGER), 0)
            ELSE 0 END AS opening_quantity,
       CASE WHEN opening_value IS NULL OR opening_value = '-' THEN 0
            WHEN regexp_matches(regexp_replace(opening_value, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
            THEN coalesce(try_cast(round(CAST(regexp_replace(opening_value, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0)
            ELSE 0 END::DECIMAL(18,2) AS opening_value,
       CASE WHEN receipt_quantity IS NULL OR receipt_quantity = '-' THEN 0
            WHEN regexp_matches(regexp_replace(receipt_quantity, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
            THEN coalesce(try_cast(regexp_extract(regexp_replace(receipt_quantity, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+') AS INTEGER), 0)
            ELSE 0 END AS receipt_quantity,
       CASE WHEN receipt_value IS NULL OR receipt_value = '-' THEN 0
            WHEN regexp_matches(regexp_replace(receipt_value, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
            THEN coalesce(try_cast(round(CAST(regexp_replace(receipt_value, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0)
            ELSE 0 END::DECIMAL(18,2) AS receipt_value,
       CASE WHEN issue_quantity IS NULL OR issue_quantity = '-' THEN 0
            WHEN regexp_matches(regexp_replace(issue_quantity, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
            THEN coalesce(try_cast(regexp_extract(regexp_replace(issue_quantity, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+') AS INTEGER), 0)
            ELSE 0 END AS issue_quantity,
       CASE WHEN issue_value IS NULL OR issue_value = '-' THEN 0
            WHEN regexp_matches(regexp_replace(issue_value, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
            THEN coalesce(try_cast(round(CAST(regexp_replace(issue_value, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0)
            ELSE 0 END::DECIMAL(18,2) AS issue_value,
       CASE WHEN closing_quantity IS NULL OR closing_quantity = '-' THEN 0
            WHEN regexp_matches(regexp_replace(closing_quantity, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
            THEN coalesce(try_cast(regexp_extract(regexp_replace(closing_quantity, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+') AS INTEGER), 0)
            ELSE 0 END AS closing_quantity,
       CASE WHEN closing_value IS NULL OR closing_value = '-' THEN 0
            WHEN regexp_matches(regexp_replace(closing_value, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
            THEN coalesce(try_cast(round(CAST(regexp_replace(closing_value, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0)
            ELSE 0 END::DECIMAL(18,2) AS closing_value,
       CASE WHEN stale_stock IS NULL OR stale_stock = '-' THEN 0
            WHEN regexp_matches(regexp_replace(stale_stock, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
            THEN coalesce(try_cast(regexp_extract(regexp_replace(stale_stock, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+') AS INTEGER), 0)
            ELSE 0 END AS stale_stock,
       file_id, file_path
FROM classified_lines
WHERE reason IS NULL
