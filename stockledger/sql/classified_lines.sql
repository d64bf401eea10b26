-- uses: raw_lines
SELECT *,
       CASE WHEN (item IS NOT NULL)::INT + (opening_quantity IS NOT NULL)::INT
                 + (opening_value IS NOT NULL)::INT + (receipt_quantity IS NOT NULL)::INT
                 + (receipt_value IS NOT NULL)::INT + (issue_quantity IS NOT NULL)::INT
                 + (issue_value IS NOT NULL)::INT + (closing_quantity IS NOT NULL)::INT
                 + (closing_value IS NOT NULL)::INT + (stale_stock IS NOT NULL)::INT < 2 THEN 'sparse'
            WHEN item IS NULL OR trim(item, ' ') IN ('TOTAL', 'ITEM DESCRIPTION', 'itemdescri') THEN 'marker'
       END AS reason
FROM raw_lines
