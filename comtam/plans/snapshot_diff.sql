-- Keys added, removed, changed and unchanged between consecutive customer snapshots.
WITH days AS (
    SELECT ingest_date, row_number() OVER (ORDER BY ingest_date) AS k
    FROM (SELECT DISTINCT ingest_date FROM customer_snapshots)
), latest AS (
    SELECT * FROM customer_snapshots WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, ingest_date ORDER BY updated_at DESC,
        name, birthday, city, phone, customer_segment, registration_date) = 1
), r AS (
    SELECT l.*, d.k FROM latest l JOIN days d USING (ingest_date)
), pairs AS (
    SELECT coalesce(c.k, p.k + 1) AS k, c.customer_id AS cur_id, p.customer_id AS prev_id,
           (c.name IS NOT DISTINCT FROM p.name AND c.birthday IS NOT DISTINCT FROM p.birthday
            AND c.city IS NOT DISTINCT FROM p.city AND c.phone IS NOT DISTINCT FROM p.phone
            AND c.customer_segment IS NOT DISTINCT FROM p.customer_segment
            AND c.registration_date IS NOT DISTINCT FROM p.registration_date
            AND c.updated_at IS NOT DISTINCT FROM p.updated_at) AS same
    FROM r c FULL OUTER JOIN r p ON c.customer_id = p.customer_id AND c.k = p.k + 1
)
SELECT d.ingest_date,
       count(*) FILTER (WHERE prev_id IS NULL) AS added,
       count(*) FILTER (WHERE cur_id IS NULL) AS removed,
       count(*) FILTER (WHERE cur_id IS NOT NULL AND prev_id IS NOT NULL AND NOT same) AS changed,
       count(*) FILTER (WHERE cur_id IS NOT NULL AND prev_id IS NOT NULL AND same) AS unchanged
FROM pairs JOIN days d ON d.k = pairs.k
WHERE pairs.k > 1
GROUP BY d.ingest_date
