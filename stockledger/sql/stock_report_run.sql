-- uses: company_monthly_values, monthly_totals, company_cents, company_turnover, company_rolling_turnover, days_sales_of_inventory, matched_ledger
SELECT 'monthly_values_companywise' AS report, CAST(count(*) AS BIGINT) AS row_count FROM company_monthly_values
UNION ALL SELECT 'monthly_values_vs_growth_rate', CAST(count(*) AS BIGINT) FROM monthly_totals
UNION ALL SELECT 'monthly_values_vs_moving_avg', CAST(count(*) AS BIGINT) FROM monthly_totals
UNION ALL SELECT 'monthly_company_total_vs_moving_avg', CAST(count(*) AS BIGINT) FROM company_cents
UNION ALL SELECT 'monthly_inventory_turnover_ratio', CAST(count(*) AS BIGINT) FROM monthly_totals
UNION ALL SELECT 'company_inventory_turnover_ratio', CAST(count(*) AS BIGINT) FROM company_turnover
UNION ALL SELECT 'inventory_turnover_ratio_vs_avg_ratio', CAST(count(*) AS BIGINT) FROM company_rolling_turnover
UNION ALL SELECT 'days_sales_inventory', CAST(count(*) AS BIGINT) FROM days_sales_of_inventory
UNION ALL SELECT 'matched_rows', CAST(count(*) AS BIGINT) FROM matched_ledger
