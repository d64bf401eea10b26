-- uses: statement_ledger, matched_ledger
SELECT depot, inventory_month, lines, matched_lines, CAST(cv / 100.0 AS DECIMAL(28,2)) AS closing_value,
       CAST(mcv / 100.0 AS DECIMAL(28,2)) AS matched_closing_value,
       CASE WHEN d = 0 THEN NULL ELSE sign(n) * sign(d) * ((200 * abs(n) + abs(d)) // (2 * abs(d))) / 100.0 END AS matched_share
FROM (
    SELECT depot, inventory_month, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE m) AS BIGINT) AS matched_lines,
           sum(CAST(closing_value * 100 AS BIGINT)) AS cv,
           coalesce(sum(CAST(closing_value * 100 AS BIGINT)) FILTER (WHERE m), 0) AS mcv,
           100 * coalesce(sum(CAST(closing_value * 100 AS BIGINT)) FILTER (WHERE m), 0) AS n,
           sum(CAST(closing_value * 100 AS BIGINT)) AS d
    FROM (SELECT *, line_id IN (SELECT line_id FROM matched_ledger) AS m FROM statement_ledger) s
    GROUP BY depot, inventory_month
) t
