-- uses: delivered_paths
SELECT depot, CAST(count(*) AS BIGINT) AS n_statements, min(lag) AS min_lag_days, avg(lag) AS mean_lag_days,
       max(lag) AS max_lag_days
FROM (
    SELECT depot, (epoch_us(first_arrived_at) - epoch_us(CAST(inventory_month + INTERVAL 1 MONTH AS TIMESTAMPTZ))) / 86400000000.0 AS lag
    FROM delivered_paths WHERE reason IS NULL
) t
GROUP BY depot
