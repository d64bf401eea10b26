-- uses: statement_ledger
SELECT item, inventory_month, previous_month, v / 100.0 / q AS unit_value, pv / 100.0 / pq AS previous_unit_value,
       CASE WHEN pv = 0 THEN NULL ELSE (v::DOUBLE * pq - pv::DOUBLE * q) / (pv::DOUBLE * q) * 100 END AS change_percent
FROM (
    SELECT item, inventory_month, v, q,
           lag(inventory_month) OVER w AS previous_month, lag(v) OVER w AS pv, lag(q) OVER w AS pq
    FROM (
        SELECT item, inventory_month, sum(CAST(closing_value * 100 AS BIGINT)) AS v, sum(closing_quantity) AS q
        FROM statement_ledger WHERE closing_quantity > 0 GROUP BY item, inventory_month
    ) s
    WINDOW w AS (PARTITION BY item ORDER BY inventory_month)
) t
WHERE previous_month IS NOT NULL
  -- unit values rounded to cents, from integer cents: round(v / q) and round(pv / pq)
  AND sign(v) * ((2 * abs(v) + q) // (2 * q)) <> sign(pv) * ((2 * abs(pv) + pq) // (2 * pq))
