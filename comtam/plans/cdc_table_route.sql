-- Events of the captured tables, labelled with their topic names.
WITH e AS (
    SELECT "partition", "offset",
           json_extract_string(value, '$.op') AS op,
           json_extract_string(value, '$.source.schema') AS s,
           json_extract_string(value, '$.source.table') AS t
    FROM change_events
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT "partition", "offset", op, 'pos.' || s || '.' || t AS route
FROM e WHERE s || '.' || t IN ('public.orders', 'public.order_items')
