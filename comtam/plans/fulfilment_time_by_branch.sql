-- Average and nearest-rank median / 90th percentile minutes to completion.
WITH o AS ({{silver_orders}}),
m AS (
    SELECT branch_id, (epoch_us(completed_at) - epoch_us(created_at)) / 60000000.0 AS minutes
    FROM o
    WHERE status_name = 'COMPLETED' AND created_at IS NOT NULL AND completed_at IS NOT NULL
),
r AS (
    SELECT branch_id, minutes,
           row_number() OVER (PARTITION BY branch_id ORDER BY minutes) AS rk,
           count(*) OVER (PARTITION BY branch_id) AS n
    FROM m
)
SELECT branch_id, max(n) AS orders, avg(minutes) AS avg_minutes,
       max(minutes) FILTER (WHERE rk = greatest(ceil(n * 0.5), 1)) AS p50_minutes,
       max(minutes) FILTER (WHERE rk = greatest(ceil(n * 0.9), 1)) AS p90_minutes
FROM r GROUP BY branch_id
