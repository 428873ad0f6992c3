-- Silver order lines after every landed day: per line, the usable message of
-- its earliest ingest day, highest (source time, offset) first, then the
-- earliest landing. No status filter.
WITH decoded AS (
    SELECT "partition", "offset", ingest_ts, ingest_date,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                     AND json_type(value, '$.payload') = 'OBJECT'
                THEN json_extract(value, '$.payload') END AS p
    FROM item_messages
), typed AS (
    SELECT "partition", "offset", ingest_ts, ingest_date,
           TRY_CAST(json_extract_string(p, '$.order_id') AS BIGINT) AS order_id,
           TRY_CAST(json_extract_string(p, '$.order_items_id') AS BIGINT) AS order_items_id,
           TRY_CAST(json_extract_string(p, '$.product_id') AS BIGINT) AS product_id,
           TRY_CAST(json_extract_string(p, '$.quantity') AS INTEGER) AS quantity,
           TRY_CAST(json_extract_string(p, '$.unit_cost') AS DECIMAL(10,0)) AS unit_cost,
           TRY_CAST(json_extract_string(p, '$.unit_price') AS DECIMAL(10,0)) AS unit_price,
           make_timestamp(TRY_CAST(json_extract_string(p, '$.created_at') AS BIGINT)) AS created_at,
           json_extract_string(p, '$.__op') AS op,
           TRY_CAST(json_extract_string(p, '$.__source_ts_ms') AS BIGINT) AS source_ts
    FROM decoded
    WHERE p IS NOT NULL
)
SELECT order_id, order_items_id, product_id, quantity, unit_cost, unit_price, created_at,
       ingest_ts, ingest_date
FROM typed
WHERE order_items_id IS NOT NULL AND op IS DISTINCT FROM 'd'
QUALIFY row_number() OVER (
    PARTITION BY order_items_id
    ORDER BY ingest_date, source_ts DESC NULLS LAST, "offset" DESC, ingest_ts) = 1
