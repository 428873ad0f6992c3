-- Orders holding both products, for every pair bought together.
WITH o AS ({{silver_orders}}), i AS ({{silver_order_items}}),
bp AS (
    SELECT DISTINCT i.order_id, i.product_id FROM i JOIN o ON o.order_id = i.order_id
    WHERE o.status_name = 'COMPLETED' AND i.product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM bp a JOIN bp b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2
