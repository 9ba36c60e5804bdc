SELECT product_id, coalesce(avg_price, mean_price) AS avg_price
FROM known_products
FULL JOIN (
    SELECT product_id, (mean_cents(price))::DECIMAL(10, 2) AS mean_price
    FROM fact_orders
    GROUP BY product_id
) USING (product_id)
WHERE product_id IS NOT NULL
