-- Every snapshot day and customer on it, with the orders known when the day
-- began and whether the customer ordered in the 28 days that followed.
WITH o AS (
    SELECT customer_id, total_amount, ingest_date, created_at FROM ({{silver_orders}})
    WHERE status_name = 'COMPLETED' AND created_at IS NOT NULL
), d AS (
    SELECT DISTINCT ingest_date AS as_of, customer_id FROM customer_snapshots WHERE customer_id <> 0
), j AS (
    SELECT d.as_of, d.customer_id, o.total_amount, o.created_at,
           o.ingest_date < d.as_of AND o.created_at < d.as_of AS known,
           o.created_at >= d.as_of - INTERVAL 28 DAY AS recent,
           o.created_at >= d.as_of AND o.created_at < d.as_of + INTERVAL 28 DAY AS ahead
    FROM d LEFT JOIN o ON d.customer_id = o.customer_id
)
SELECT as_of, customer_id,
       count(*) FILTER (WHERE known) AS orders_total,
       count(*) FILTER (WHERE known AND recent) AS orders_28d,
       coalesce(sum(total_amount) FILTER (WHERE known AND recent), 0) AS spend_28d,
       as_of - CAST(max(created_at) FILTER (WHERE known) AS DATE) AS days_since_last,
       CASE WHEN as_of + 28 <= (SELECT max(ingest_date) FROM order_messages)
            THEN coalesce(bool_or(ahead), false) END AS ordered_next_28d
FROM j GROUP BY as_of, customer_id
