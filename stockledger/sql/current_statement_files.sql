-- uses: delivered_paths
SELECT file_path, file_id, depot, inventory_month, arrived_at
FROM delivered_paths
WHERE reason IS NULL
