-- Per order, what its raw messages say.
WITH p AS (
    SELECT "partition", "offset", ingest_ts,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                     AND json_type(value, '$.payload') = 'OBJECT'
                THEN json_extract(value, '$.payload') END AS p
    FROM order_messages
), t AS (
    SELECT "partition", "offset", ingest_ts,
           TRY_CAST(json_extract_string(p, '$.order_id') AS BIGINT) AS order_id,
           json_extract_string(p, '$.status') AS status,
           json_extract_string(p, '$.__op') AS op,
           TRY_CAST(json_extract_string(p, '$.__source_ts_ms') AS BIGINT) AS source_ts
    FROM p WHERE p IS NOT NULL
)
SELECT order_id,
       count(DISTINCT ("partition", "offset")) AS positions,
       arg_max(status, (source_ts, "offset")) FILTER (WHERE op IS DISTINCT FROM 'd') AS latest_status,
       bool_or(coalesce(op = 'd', false)) AS deleted,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts,
       bool_or(op IS DISTINCT FROM 'd' AND coalesce(status IN ('COMPLETED', 'CANCELED'), false)) AS finished
FROM t WHERE order_id IS NOT NULL
GROUP BY order_id
