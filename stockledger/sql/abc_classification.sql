-- uses: statement_ledger
SELECT item, CAST(v / 100.0 AS DECIMAL(28,2)) AS issue_value,
       CASE WHEN total = 0 THEN NULL ELSE cum::DOUBLE / total * 100 END AS cumulative_share,
       CASE WHEN total <> 0 AND cum::DOUBLE / total * 100 <= 80 THEN 'A'
            WHEN total <> 0 AND cum::DOUBLE / total * 100 <= 95 THEN 'B'
            ELSE 'C' END AS class
FROM (
    SELECT item, v, sum(v) OVER (ORDER BY v DESC, item ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(v) OVER () AS total
    FROM (SELECT item, sum(CAST(issue_value * 100 AS BIGINT)) AS v FROM statement_ledger GROUP BY item) s
) t
