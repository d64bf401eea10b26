-- uses:
SELECT file_path, file_id, depot, arrived_at, first_arrived_at,
       CASE WHEN name NOT LIKE '%.csv' THEN 'suffix'
            WHEN name LIKE '\_%' ESCAPE '\' OR name LIKE '.%' THEN 'hidden'
            WHEN NOT regexp_matches(stem, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 OR try_strptime(stem, '%Y-%m-%d') IS NULL THEN 'month'
       END AS reason,
       CASE WHEN regexp_matches(stem, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN CAST(try_strptime(stem, '%Y-%m-%d') AS DATE) END AS inventory_month
FROM (
    SELECT *, regexp_replace(name, '\.csv$', '') AS stem
    FROM (
        SELECT file_path, file_id, depot, arrived_at,
               min(arrived_at) OVER (PARTITION BY file_path) AS first_arrived_at,
               regexp_extract(file_path, '[^/]*$') AS name,
               row_number() OVER (PARTITION BY file_path ORDER BY arrived_at DESC, file_id DESC) AS rn
        FROM statement_files
    ) ranked
    WHERE rn = 1
) named
