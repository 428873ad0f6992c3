-- Log positions landed more than once.
WITH logs AS (
    SELECT topic, "partition", "offset", ingest_ts FROM order_messages
    UNION ALL
    SELECT topic, "partition", "offset", ingest_ts FROM item_messages
)
SELECT topic, "partition", "offset", count(*) AS copies,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM logs GROUP BY topic, "partition", "offset" HAVING count(*) > 1
