-- Identical message values found at two or more log positions of a topic.
WITH logs AS (
    SELECT topic, key, value, "partition", "offset" FROM order_messages
    UNION ALL
    SELECT topic, key, value, "partition", "offset" FROM item_messages
)
SELECT topic, min(key) AS key,
       min(struct_pack(p := "partition", o := "offset")).p AS first_partition,
       min(struct_pack(p := "partition", o := "offset")).o AS first_offset,
       count(DISTINCT ("partition", "offset")) AS offsets
FROM logs WHERE value IS NOT NULL
GROUP BY topic, value HAVING count(DISTINCT ("partition", "offset")) >= 2
