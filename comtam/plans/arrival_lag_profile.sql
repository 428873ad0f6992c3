-- Days between an event's local date and the day its message landed.
WITH logs AS (
    SELECT topic, value, ingest_date FROM order_messages
    UNION ALL
    SELECT topic, value, ingest_date FROM item_messages
), p AS (
    SELECT topic, ingest_date,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                     AND json_type(value, '$.payload') = 'OBJECT'
                THEN json_extract(value, '$.payload') END AS p
    FROM logs
), t AS (
    SELECT topic, ingest_date,
           make_timestamp(TRY_CAST(json_extract_string(p, '$.created_at') AS BIGINT)) AS created_at,
           TRY_CAST(json_extract_string(p, '$.order_id') AS BIGINT) AS order_id
    FROM p WHERE p IS NOT NULL
)
SELECT topic, CAST(ingest_date - CAST(created_at AS DATE) AS INTEGER) AS lag_days,
       count(*) AS rows, count(DISTINCT order_id) AS orders
FROM t WHERE created_at IS NOT NULL
GROUP BY 1, 2
