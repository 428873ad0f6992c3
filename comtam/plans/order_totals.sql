-- Each silver order's total as the sum of quantity x unit_price over its lines.
WITH o AS ({{silver_orders}}), i AS ({{silver_order_items}})
SELECT o.order_id,
       CAST(coalesce(sum(coalesce(i.quantity * i.unit_price, 0)), 0) AS DECIMAL(38,0)) AS items_total,
       count(i.order_items_id) AS line_count
FROM o LEFT JOIN i ON i.order_id = o.order_id
GROUP BY o.order_id
