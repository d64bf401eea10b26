-- uses: company_monthly_values
SELECT company_name, inventory_month, 'opening_value' AS measure, opening_value AS value FROM company_monthly_values
UNION ALL
SELECT company_name, inventory_month, 'receipt_value', receipt_value FROM company_monthly_values
UNION ALL
SELECT company_name, inventory_month, 'issue_value', issue_value FROM company_monthly_values
UNION ALL
SELECT company_name, inventory_month, 'closing_value', closing_value FROM company_monthly_values
