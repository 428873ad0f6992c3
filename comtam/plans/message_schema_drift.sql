-- Fields that change messages carry, with their JSON types, against those declared.
WITH logs AS (
    SELECT 'orders' AS table_name, value, ingest_date FROM order_messages
    UNION ALL
    SELECT 'order_items', value, ingest_date FROM item_messages
), p AS (
    SELECT table_name, ingest_date, json_extract(value, '$.payload') AS payload FROM logs
    WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.payload') = 'OBJECT'
), f AS (
    SELECT table_name, ingest_date, payload, unnest(json_keys(payload)) AS field FROM p
), t AS (
    SELECT table_name, field, ingest_date, json_type(payload, '$."' || field || '"') AS kind FROM f
), found AS (
    SELECT table_name, field,
           CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                     WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
           count(*) AS messages, min(ingest_date) AS first_date, max(ingest_date) AS last_date
    FROM t GROUP BY ALL
), declared AS (
    SELECT unnest(['orders', 'order_items']) AS table_name,
           unnest([['customer_id', 'branch_id', 'payment_id', 'total_amount', 'completed_at', 'canceled_at', 'status'],
                   ['order_items_id', 'product_id', 'quantity', 'unit_price', 'unit_cost']]) AS own
), names AS (
    SELECT table_name, unnest(own || ['__op', '__table', '__db', '__ts_ms', '__source_ts_ms', 'order_id', 'created_at']) AS field
    FROM declared
)
SELECT coalesce(f.table_name, n.table_name) AS table_name, coalesce(f.field, n.field) AS field,
       coalesce(f.json_type, 'missing') AS json_type, coalesce(f.messages, 0) AS messages,
       f.first_date, f.last_date, n.field IS NOT NULL AS declared
FROM found f FULL JOIN names n ON f.table_name = n.table_name AND f.field = n.field
