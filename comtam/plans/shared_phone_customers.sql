-- Normalised phones held by two or more customer ids.
WITH latest AS (
    SELECT customer_id, phone FROM customer_snapshots WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingest_date DESC, updated_at DESC, phone) = 1
), n AS (
    SELECT customer_id,
           regexp_replace(regexp_replace(phone, '[ \t\n\r\f\v()+\-]', '', 'g'), '^84', '0') AS phone
    FROM latest
)
SELECT phone, count(DISTINCT customer_id) AS customer_count, list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM n WHERE phone IS NOT NULL AND length(phone) >= 9
GROUP BY phone HAVING count(DISTINCT customer_id) >= 2
