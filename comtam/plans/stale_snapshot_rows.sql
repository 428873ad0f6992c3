-- Snapshot rows whose update time went backwards against the previous snapshot of the key.
WITH rows AS (
    SELECT 'customer_snapshots' AS table_name, customer_id AS id, ingest_date, max(updated_at) AS updated_at
    FROM customer_snapshots WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'branch_snapshots', branch_id, ingest_date, max(updated_at)
    FROM branch_snapshots WHERE branch_id IS NOT NULL GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'product_snapshots', product_id, ingest_date, max(updated_at)
    FROM product_snapshots WHERE product_id IS NOT NULL GROUP BY 1, 2, 3
), w AS (
    SELECT *, lag(updated_at) OVER (PARTITION BY table_name, id ORDER BY ingest_date) AS prev_updated_at
    FROM rows
)
SELECT table_name, id, ingest_date, updated_at, prev_updated_at FROM w WHERE updated_at < prev_updated_at
