-- uses: company_list, company_rolling_turnover
SELECT r.* FROM company_rolling_turnover r
WHERE r.company_name = (SELECT company_name FROM company_list WHERE position = 1)
