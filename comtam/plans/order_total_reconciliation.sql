-- Completed orders whose stored total is missing or differs from their lines.
WITH o AS ({{silver_orders}}), t AS ({{order_totals}})
SELECT o.order_id, o.total_amount, t.items_total,
       CAST(o.total_amount - t.items_total AS DECIMAL(38,0)) AS diff, t.line_count
FROM o JOIN t ON t.order_id = o.order_id
WHERE o.status_name = 'COMPLETED' AND (o.total_amount IS NULL OR o.total_amount <> t.items_total)
