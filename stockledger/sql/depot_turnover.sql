-- uses: statement_ledger
SELECT depot, inventory_month, CASE WHEN d = 0 THEN NULL ELSE sign(n) * sign(d) * ((200 * abs(n) + abs(d)) // (2 * abs(d))) / 100.0 END AS inventory_turnover_ratio
FROM (
    SELECT depot, inventory_month, 2 * sum(CAST(issue_value * 100 AS BIGINT)) AS n,
           sum(CAST(opening_value * 100 AS BIGINT)) + sum(CAST(closing_value * 100 AS BIGINT)) AS d
    FROM statement_ledger
    GROUP BY depot, inventory_month
) t
