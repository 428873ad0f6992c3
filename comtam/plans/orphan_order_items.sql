-- Stored lines whose order is not a stored finished order, with the reason.
WITH o AS ({{silver_orders}}), i AS ({{silver_order_items}}),
payloads AS (
    SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                     AND json_type(value, '$.payload') = 'OBJECT'
                THEN json_extract(value, '$.payload') END AS p
    FROM order_messages
),
seen AS (
    SELECT DISTINCT TRY_CAST(json_extract_string(p, '$.order_id') AS BIGINT) AS order_id
    FROM payloads WHERE p IS NOT NULL
)
SELECT i.order_items_id, i.order_id, i.created_at,
       CASE WHEN i.order_id IN (SELECT order_id FROM seen WHERE order_id IS NOT NULL)
            THEN 'unfinished' ELSE 'no_order_message' END AS reason
FROM i
WHERE i.order_id IS NULL OR i.order_id NOT IN (SELECT order_id FROM o)
