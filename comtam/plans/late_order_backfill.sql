-- Per arrival day, the other event days that received inserted rows.
WITH o AS ({{silver_orders}}), i AS ({{silver_order_items}}),
rows AS (
    SELECT ingest_date, CAST(created_at AS DATE) AS event_date, order_id, 0 AS line FROM o
    WHERE created_at IS NOT NULL
    UNION ALL
    SELECT ingest_date, CAST(created_at AS DATE) AS event_date, order_id, 1 AS line FROM i
    WHERE created_at IS NOT NULL
)
SELECT ingest_date, event_date, count(DISTINCT order_id) AS order_count, sum(line) AS line_count
FROM rows WHERE event_date <> ingest_date
GROUP BY ingest_date, event_date
