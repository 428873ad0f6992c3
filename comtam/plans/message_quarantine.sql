-- Landed messages the silver jobs cannot use, with the first failing check.
WITH o AS (
    SELECT topic, "partition", "offset", ingest_ts, ingest_date,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                     AND json_type(value, '$.payload') = 'OBJECT'
                THEN json_extract(value, '$.payload') END AS p
    FROM order_messages
), i AS (
    SELECT topic, "partition", "offset", ingest_ts, ingest_date,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                     AND json_type(value, '$.payload') = 'OBJECT'
                THEN json_extract(value, '$.payload') END AS p
    FROM item_messages
), checked AS (
    SELECT topic, "partition", "offset", ingest_ts, ingest_date, CASE
        WHEN p IS NULL THEN 'unparseable'
        WHEN TRY_CAST(json_extract_string(p, '$.order_id') AS BIGINT) IS NULL THEN 'null_id'
        WHEN coalesce(json_extract_string(p, '$.status') NOT IN ('PENDING', 'COMPLETED', 'CANCELED'), true) THEN 'bad_status'
        WHEN json_extract_string(p, '$.total_amount') IS NOT NULL
             AND TRY_CAST(json_extract_string(p, '$.total_amount') AS DECIMAL(12,0)) IS NULL THEN 'bad_amount'
        WHEN make_timestamp(TRY_CAST(json_extract_string(p, '$.created_at') AS BIGINT)) IS NULL THEN 'null_time'
        END AS reason
    FROM o
    UNION ALL
    SELECT topic, "partition", "offset", ingest_ts, ingest_date, CASE
        WHEN p IS NULL THEN 'unparseable'
        WHEN TRY_CAST(json_extract_string(p, '$.order_items_id') AS BIGINT) IS NULL THEN 'null_id'
        WHEN (json_extract_string(p, '$.unit_price') IS NOT NULL
              AND TRY_CAST(json_extract_string(p, '$.unit_price') AS DECIMAL(10,0)) IS NULL)
          OR (json_extract_string(p, '$.unit_cost') IS NOT NULL
              AND TRY_CAST(json_extract_string(p, '$.unit_cost') AS DECIMAL(10,0)) IS NULL) THEN 'bad_amount'
        WHEN make_timestamp(TRY_CAST(json_extract_string(p, '$.created_at') AS BIGINT)) IS NULL THEN 'null_time'
        END AS reason
    FROM i
)
SELECT * FROM checked WHERE reason IS NOT NULL
