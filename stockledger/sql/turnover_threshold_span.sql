-- uses: month_cents
SELECT min(inventory_month) AS first_month, max(inventory_month) AS last_month, 1.0::DOUBLE AS threshold
FROM month_cents
