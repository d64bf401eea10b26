-- uses: month_cents
SELECT inventory_month, strftime(inventory_month, '%B') AS month,
       o / 100.0 AS total_opening_value, r / 100.0 AS total_receipt_value,
       i / 100.0 AS total_issue_value, c / 100.0 AS total_closing_value
FROM month_cents
