-- Order change events with deletes as flagged last-known rows; tombstones dropped.
WITH e AS (
    SELECT "partition", "offset", value,
           json_extract_string(value, '$.op') = 'd' AS is_delete
    FROM change_events
    WHERE topic = 'pos.public.orders' AND value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), r AS (
    SELECT "partition", "offset",
           CASE WHEN is_delete THEN json_extract(value, '$.before') ELSE json_extract(value, '$.after') END AS img,
           json_extract_string(value, '$.op') AS __op,
           CASE WHEN is_delete THEN 'true' ELSE 'false' END AS __deleted
    FROM e
)
SELECT "partition", "offset",
       TRY_CAST(json_extract_string(img, '$.order_id') AS BIGINT) AS order_id,
       json_extract_string(img, '$.status') AS status,
       json_extract_string(img, '$.total_amount') AS total_amount,
       __op, __deleted
FROM r WHERE TRY_CAST(json_extract_string(img, '$.order_id') AS BIGINT) IS NOT NULL
