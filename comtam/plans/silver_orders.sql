-- Silver orders after every landed day: per order, the usable terminal
-- message of its earliest ingest day, highest (source time, offset) first,
-- then the earliest landing.
WITH decoded AS (
    SELECT "partition", "offset", ingest_ts, ingest_date,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                     AND json_type(value, '$.payload') = 'OBJECT'
                THEN json_extract(value, '$.payload') END AS p
    FROM order_messages
), typed AS (
    SELECT "partition", "offset", ingest_ts, ingest_date,
           TRY_CAST(json_extract_string(p, '$.order_id') AS BIGINT) AS order_id,
           TRY_CAST(json_extract_string(p, '$.customer_id') AS BIGINT) AS customer_id,
           TRY_CAST(json_extract_string(p, '$.branch_id') AS BIGINT) AS branch_id,
           TRY_CAST(json_extract_string(p, '$.payment_id') AS BIGINT) AS payment_id,
           TRY_CAST(json_extract_string(p, '$.total_amount') AS DECIMAL(12,0)) AS total_amount,
           make_timestamp(TRY_CAST(json_extract_string(p, '$.created_at') AS BIGINT)) AS created_at,
           make_timestamp(TRY_CAST(json_extract_string(p, '$.completed_at') AS BIGINT)) AS completed_at,
           make_timestamp(TRY_CAST(json_extract_string(p, '$.canceled_at') AS BIGINT)) AS canceled_at,
           json_extract_string(p, '$.status') AS status,
           json_extract_string(p, '$.__op') AS op,
           TRY_CAST(json_extract_string(p, '$.__source_ts_ms') AS BIGINT) AS source_ts
    FROM decoded
    WHERE p IS NOT NULL
)
SELECT order_id, customer_id, branch_id, payment_id, total_amount, created_at, completed_at,
       canceled_at, status AS status_name, ingest_ts, ingest_date
FROM typed
WHERE order_id IS NOT NULL AND op IS DISTINCT FROM 'd' AND status IN ('COMPLETED', 'CANCELED')
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY ingest_date, source_ts DESC NULLS LAST, "offset" DESC, ingest_ts) = 1
