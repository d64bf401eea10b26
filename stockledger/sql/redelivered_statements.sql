-- uses:
SELECT file_path, arg_max(depot, (arrived_at, file_id)) AS depot, CAST(count(*) AS BIGINT) AS n_deliveries,
       CAST(count(DISTINCT checksum) AS BIGINT) AS n_checksums,
       CASE WHEN count(DISTINCT checksum) = 1 THEN 'identical' ELSE 'changed' END AS kind,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       arg_max(file_id, (arrived_at, file_id)) AS current_file_id
FROM statement_files
GROUP BY file_path
HAVING count(*) >= 2
