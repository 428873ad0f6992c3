-- The five most frequent partners of each product.
WITH p AS ({{product_pair_counts}}),
both_ways AS (
    SELECT product_a AS product_id, product_b AS partner_id, orders FROM p
    UNION ALL
    SELECT product_b, product_a, orders FROM p
)
SELECT product_id, CAST(rk AS INTEGER) AS rank, partner_id, orders FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, partner_id) AS rk
    FROM both_ways
) WHERE rk <= 5
