-- uses: company_cents
SELECT company_name, inventory_month, strftime(inventory_month, '%B') AS month,
       o / 100.0 AS total_opening_value,
       CASE WHEN po = 0 THEN NULL ELSE sign(100 * (o - po)) * sign(po) * ((200 * abs(100 * (o - po)) + abs(po)) // (2 * abs(po))) / 100.0 END AS MoM_growth_percent_ov,
       r / 100.0 AS total_receipt_value,
       CASE WHEN pr = 0 THEN NULL ELSE sign(100 * (r - pr)) * sign(pr) * ((200 * abs(100 * (r - pr)) + abs(pr)) // (2 * abs(pr))) / 100.0 END AS MoM_growth_percent_rv,
       i / 100.0 AS total_issue_value,
       CASE WHEN pi = 0 THEN NULL ELSE sign(100 * (i - pi)) * sign(pi) * ((200 * abs(100 * (i - pi)) + abs(pi)) // (2 * abs(pi))) / 100.0 END AS MoM_growth_percent_iv,
       c / 100.0 AS total_closing_value,
       CASE WHEN pc = 0 THEN NULL ELSE sign(100 * (c - pc)) * sign(pc) * ((200 * abs(100 * (c - pc)) + abs(pc)) // (2 * abs(pc))) / 100.0 END AS MoM_growth_percent_cv
FROM (
    SELECT *, lag(o) OVER w AS po, lag(r) OVER w AS pr, lag(i) OVER w AS pi, lag(c) OVER w AS pc
    FROM company_cents
    WINDOW w AS (PARTITION BY company_name ORDER BY inventory_month)
) t
