-- Share of finished orders that were canceled, per branch.
WITH o AS ({{silver_orders}})
SELECT branch_id, count(*) AS finished,
       count(*) FILTER (WHERE status_name = 'CANCELED') AS canceled,
       count(*) FILTER (WHERE status_name = 'CANCELED') / count(*) AS cancel_rate
FROM o GROUP BY branch_id
