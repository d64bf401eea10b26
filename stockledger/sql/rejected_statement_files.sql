-- uses: delivered_paths
SELECT p.file_path, p.file_id, p.depot, p.reason,
       CAST((SELECT count(*) FROM statement_lines l WHERE l.file_id = p.file_id) AS BIGINT) AS line_count
FROM delivered_paths p
WHERE p.reason IS NOT NULL
