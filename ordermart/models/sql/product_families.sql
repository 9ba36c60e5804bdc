WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS kin
    FROM product_pairs
    WHERE 5 * shared_buyers >= buyers_a + buyers_b - shared_buyers
),
reached (product_id, origin) AS (
    SELECT product_id, product_id FROM fact_orders WHERE product_id IS NOT NULL
    UNION
    SELECT kin, origin FROM reached JOIN links USING (product_id) WHERE origin < kin
)
SELECT product_id, min(origin) AS family_id,
       count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY product_id
