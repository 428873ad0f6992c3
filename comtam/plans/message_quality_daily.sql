-- Per topic and arrival day: rows, null values, unparseable values, deletes
-- and repeated positions.
WITH logs AS (
    SELECT topic, ingest_date, value, "partition", "offset" FROM order_messages
    UNION ALL
    SELECT topic, ingest_date, value, "partition", "offset" FROM item_messages
), j AS (
    SELECT *,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                     AND json_type(value, '$.payload') = 'OBJECT'
                THEN json_extract(value, '$.payload') END AS payload
    FROM logs
), p AS (
    SELECT *, payload IS NOT NULL AS parsed, json_extract_string(payload, '$.__op') AS op FROM j
)
SELECT topic, ingest_date, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT parsed) AS unparseable,
       count(*) FILTER (WHERE parsed AND op = 'd') AS deletes,
       count(*) - count(DISTINCT ("partition", "offset")) AS repeated_rows
FROM p GROUP BY topic, ingest_date
