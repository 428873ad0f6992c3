-- Share of finished orders placed by the walk-in guest, per branch.
WITH o AS ({{silver_orders}})
SELECT branch_id, count(*) AS orders,
       count(*) FILTER (WHERE customer_id = 0) AS guest_orders,
       count(*) FILTER (WHERE customer_id = 0) / count(*) AS guest_share
FROM o GROUP BY branch_id
