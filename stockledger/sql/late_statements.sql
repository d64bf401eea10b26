-- uses: current_statement_files
SELECT file_path, depot, inventory_month, arrived_at,
       CAST(floor((epoch_us(arrived_at) - epoch_us(CAST(inventory_month + INTERVAL 1 MONTH AS TIMESTAMPTZ))) / 86400000000.0) AS INTEGER) AS days_late
FROM current_statement_files
WHERE epoch_us(arrived_at) > epoch_us(CAST(inventory_month + INTERVAL 1 MONTH AS TIMESTAMPTZ)) + 45 * 86400000000
