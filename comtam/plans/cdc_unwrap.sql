-- New row images of order change events, with operation and timing fields.
WITH e AS (
    SELECT "partition", "offset", value FROM change_events
    WHERE topic = 'pos.public.orders' AND json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT "partition", "offset",
       TRY_CAST(json_extract_string(value, '$.after.order_id') AS BIGINT) AS order_id,
       TRY_CAST(json_extract_string(value, '$.after.customer_id') AS BIGINT) AS customer_id,
       TRY_CAST(json_extract_string(value, '$.after.branch_id') AS BIGINT) AS branch_id,
       TRY_CAST(json_extract_string(value, '$.after.payment_id') AS BIGINT) AS payment_id,
       json_extract_string(value, '$.after.total_amount') AS total_amount,
       TRY_CAST(json_extract_string(value, '$.after.created_at') AS BIGINT) AS created_at,
       TRY_CAST(json_extract_string(value, '$.after.completed_at') AS BIGINT) AS completed_at,
       TRY_CAST(json_extract_string(value, '$.after.canceled_at') AS BIGINT) AS canceled_at,
       json_extract_string(value, '$.after.status') AS status,
       json_extract_string(value, '$.op') AS __op,
       json_extract_string(value, '$.source.table') AS __table,
       json_extract_string(value, '$.source.db') AS __db,
       TRY_CAST(json_extract_string(value, '$.ts_ms') AS BIGINT) AS __ts_ms,
       TRY_CAST(json_extract_string(value, '$.source.ts_ms') AS BIGINT) AS __source_ts_ms
FROM e WHERE json_extract_string(value, '$.op') IN ('c', 'u', 'r')
