-- uses: company_monthly_values
SELECT company_name, inventory_month, opening_value, receipt_value, issue_value, closing_value,
       abs(opening_value) / nullif((SELECT max(abs(opening_value)) FROM company_monthly_values), 0) * 100 AS opening_value_scaled,
       abs(receipt_value) / nullif((SELECT max(abs(receipt_value)) FROM company_monthly_values), 0) * 100 AS receipt_value_scaled,
       abs(issue_value) / nullif((SELECT max(abs(issue_value)) FROM company_monthly_values), 0) * 100 AS issue_value_scaled,
       abs(closing_value) / nullif((SELECT max(abs(closing_value)) FROM company_monthly_values), 0) * 100 AS closing_value_scaled
FROM company_monthly_values
